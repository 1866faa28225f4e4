-- sales_by_zip_and_class: yearly sales, total and median price per zip code and property class.
WITH sales_d AS (SELECT *, CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END AS sale_day FROM sales_history),
kept AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq) AS rn FROM sales_d WHERE sale_day > DATE '1980-01-01') WHERE rn = 1),
clean AS (SELECT * REPLACE (coalesce(salesTypeCode, 'Not Applicable') AS salesTypeCode, coalesce(salesTypeDsc, 'Not Applicable') AS salesTypeDsc) FROM kept),
props_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY propertyKey ORDER BY arrival_seq) AS rn FROM properties) WHERE rn = 1)
SELECT CASE WHEN regexp_matches(trim(p.propertyZipCode), '^[0-9]{5}(-[0-9]{4})?$') THEN substr(trim(p.propertyZipCode), 1, 5) END AS zip5,
       coalesce(p.propertyClassTypeDsc, 'Not Applicable') AS propertyClassTypeDsc, CAST(year(c.sale_day) AS INTEGER) AS year,
       count(*) AS sales, CAST(sum(c.saleAmt) AS DECIMAL(38,2)) AS total_amt,
       CAST(quantile_cont(CAST(c.saleAmt AS DOUBLE), 0.5) AS DOUBLE) AS median_amt
FROM clean c JOIN props_first p ON c.propertyKey = p.propertyKey
GROUP BY ALL
