-- sales_per_property_skew: properties per number of distinct sales.
SELECT sales_per_property, count(*) AS properties
FROM (SELECT propertyKey, count(DISTINCT salesHistoryKey) AS sales_per_property FROM sales_history GROUP BY 1)
GROUP BY 1
