-- orphan_sale_properties: sales whose property key has no property record.
WITH sales_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq) AS rn FROM sales_history) WHERE rn = 1)
SELECT salesHistoryKey, propertyKey FROM sales_first
WHERE propertyKey NOT IN (SELECT propertyKey FROM properties)
