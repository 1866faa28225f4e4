-- repeat_sale_price_change: each sale with the property's preceding sale.
WITH sales_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq) AS rn FROM sales_history) WHERE rn = 1)
, s AS (SELECT salesHistoryKey, propertyKey, CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END AS sale_day, saleAmt FROM sales_first),
o AS (SELECT *, lag(salesHistoryKey) OVER w AS prev_key, lag(sale_day) OVER w AS prev_day, lag(saleAmt) OVER w AS prev_amt
      FROM s WHERE sale_day IS NOT NULL AND saleAmt > 0 WINDOW w AS (PARTITION BY propertyKey ORDER BY sale_day, salesHistoryKey))
SELECT salesHistoryKey, propertyKey, sale_day, prev_key, prev_day, CAST(sale_day - prev_day AS INTEGER) AS days_between,
       (CAST(saleAmt AS DOUBLE) - CAST(prev_amt AS DOUBLE)) / CAST(prev_amt AS DOUBLE) * 100 AS pct_change
FROM o WHERE prev_key IS NOT NULL
