-- sale_price_bands: kept sales per decade and price band.
WITH sales_d AS (SELECT *, CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END AS sale_day FROM sales_history),
kept AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq) AS rn FROM sales_d WHERE sale_day > DATE '1980-01-01') WHERE rn = 1),
clean AS (SELECT * REPLACE (coalesce(salesTypeCode, 'Not Applicable') AS salesTypeCode, coalesce(salesTypeDsc, 'Not Applicable') AS salesTypeDsc) FROM kept)
SELECT CAST(floor(year(sale_day) / 10) * 10 AS INTEGER) AS decade,
       CASE WHEN saleAmt < 0 THEN '<0' WHEN saleAmt = 0 THEN '0' WHEN saleAmt < 100000 THEN '0-100k'
            WHEN saleAmt < 250000 THEN '100k-250k' WHEN saleAmt < 500000 THEN '250k-500k'
            WHEN saleAmt < 1000000 THEN '500k-1m' WHEN saleAmt < 5000000 THEN '1m-5m' ELSE '5m+' END AS band,
       count(*) AS sales
FROM clean WHERE saleAmt IS NOT NULL GROUP BY ALL
