-- sale_price_outliers: market sales far outside the quartiles of their class and year.
WITH kept AS (SELECT *, CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END AS sale_day FROM sales_history WHERE CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END > DATE '1980-01-01' QUALIFY row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq) = 1),
props AS (SELECT * FROM properties QUALIFY row_number() OVER (PARTITION BY propertyKey ORDER BY arrival_seq) = 1),
market AS (SELECT k.salesHistoryKey, k.propertyKey, p.propertyClassTypeDsc, CAST(year(k.sale_day) AS INTEGER) AS year, k.saleAmt FROM kept k JOIN props p USING (propertyKey) WHERE k.salesTypeCode = '1' AND k.saleAmt > 0 AND p.propertyClassTypeDsc IS NOT NULL),
fenced AS (SELECT *, quantile_cont(CAST(saleAmt AS DOUBLE), 0.25) OVER g AS q1, quantile_cont(CAST(saleAmt AS DOUBLE), 0.75) OVER g AS q3 FROM market WINDOW g AS (PARTITION BY propertyClassTypeDsc, year))
SELECT * FROM fenced WHERE CAST(saleAmt AS DOUBLE) > q3 * power(q3 / q1, 3) OR CAST(saleAmt AS DOUBLE) < q1 / power(q3 / q1, 3)
