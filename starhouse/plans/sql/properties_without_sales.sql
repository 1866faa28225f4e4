-- properties_without_sales: properties and never-sold properties per city.
WITH props_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY propertyKey ORDER BY arrival_seq) AS rn FROM properties) WHERE rn = 1)
SELECT propertyCityName, count(*) AS properties,
       count(*) FILTER (WHERE propertyKey NOT IN (SELECT propertyKey FROM sales_history)) AS unsold
FROM props_first GROUP BY propertyCityName
