-- sales_velocity_by_city: days between a property's consecutive sales per city and year.
WITH sales_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq) AS rn FROM sales_history) WHERE rn = 1),
props_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY propertyKey ORDER BY arrival_seq) AS rn FROM properties) WHERE rn = 1)
, s AS (SELECT salesHistoryKey, propertyKey, CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END AS sale_day, saleAmt FROM sales_first),
o AS (SELECT *, lag(sale_day) OVER w AS prev_day, lag(salesHistoryKey) OVER w AS prev_key
      FROM s WHERE sale_day IS NOT NULL AND saleAmt > 0 WINDOW w AS (PARTITION BY propertyKey ORDER BY sale_day, salesHistoryKey)),
pr AS (SELECT propertyKey, sale_day, sale_day - prev_day AS days_between FROM o WHERE prev_key IS NOT NULL)
SELECT trim(p.propertyCityName) AS city, CAST(year(pr.sale_day) AS INTEGER) AS year, count(*) AS pairs,
       CAST(quantile_cont(CAST(pr.days_between AS DOUBLE), 0.5) AS DOUBLE) AS median_days,
       avg(CAST(pr.days_between AS DOUBLE)) AS avg_days
FROM pr JOIN props_first p ON pr.propertyKey = p.propertyKey
GROUP BY ALL
