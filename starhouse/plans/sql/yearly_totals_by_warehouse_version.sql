-- yearly_totals_by_warehouse_version: yearly totals of the current sales after each landing date.
WITH versions AS (SELECT DISTINCT zone_date AS version FROM sales_history),
landed AS (SELECT v.version, s.*, min(s.zone_date) OVER (PARTITION BY v.version, s.salesHistoryKey) AS first_landed FROM versions v JOIN (SELECT DISTINCT * FROM sales_history) s ON s.zone_date <= v.version),
current_rows AS (SELECT * FROM landed QUALIFY row_number() OVER (PARTITION BY version, salesHistoryKey ORDER BY arrival_seq DESC) = 1)
SELECT version, CAST(year(CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END) AS INTEGER) AS year, count(*) AS sales, CAST(sum(saleAmt) AS DECIMAL(38,2)) AS total_amt, count(*) FILTER (zone_date = version AND first_landed < version) AS revised
FROM current_rows GROUP BY ALL
