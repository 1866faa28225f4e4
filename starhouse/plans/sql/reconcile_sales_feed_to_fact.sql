-- reconcile_sales_feed_to_fact: the outcome of every feed row and the fact rows made from it.
WITH numbered AS (SELECT *, CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END AS sale_day, row_number() OVER (PARTITION BY arrival_seq) AS copy FROM sales_history),
ranked AS (SELECT *, row_number() OVER (PARTITION BY salesHistoryKey, copy = 1 AND coalesce(sale_day > DATE '1980-01-01', false) ORDER BY arrival_seq) AS arrival FROM numbered),
judged AS (SELECT *, CASE WHEN copy > 1 THEN 'copy' WHEN sale_day IS NULL THEN 'no_date' WHEN sale_day <= DATE '1980-01-01' THEN 'before_cutoff' WHEN arrival > 1 THEN 'repeated_key' ELSE 'loaded' END AS outcome FROM ranked),
types AS (SELECT coalesce(salesTypeCode, 'Not Applicable') AS code, count(DISTINCT coalesce(salesTypeDsc, 'Not Applicable')) AS n FROM judged WHERE outcome = 'loaded' GROUP BY 1)
SELECT zone_date, outcome, count(*) AS rows, CAST(sum(saleAmt) AS DECIMAL(38,2)) AS amt, CAST(coalesce(sum(n) FILTER (outcome = 'loaded'), 0) AS BIGINT) AS fact_rows, CAST(sum(saleAmt * n) FILTER (outcome = 'loaded') AS DECIMAL(38,2)) AS fact_amt
FROM judged LEFT JOIN types ON coalesce(salesTypeCode, 'Not Applicable') = code GROUP BY zone_date, outcome
