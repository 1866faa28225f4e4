-- resale_share_by_year: share of a year's sales that resell a property sold before, per city.
WITH sales_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq) AS rn FROM sales_history) WHERE rn = 1),
props_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY propertyKey ORDER BY arrival_seq) AS rn FROM properties) WHERE rn = 1)
, s AS (SELECT salesHistoryKey, propertyKey, CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END AS sale_day FROM sales_first WHERE (CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END) IS NOT NULL AND saleAmt > 0),
o AS (SELECT *, lag(salesHistoryKey) OVER (PARTITION BY propertyKey ORDER BY sale_day, salesHistoryKey) AS prev_key FROM s)
SELECT trim(p.propertyCityName) AS city, CAST(year(o.sale_day) AS INTEGER) AS year, count(*) AS sales,
       count(o.prev_key) AS resales, count(o.prev_key) / count(*) AS resale_share
FROM o JOIN props_first p ON o.propertyKey = p.propertyKey
GROUP BY ALL
