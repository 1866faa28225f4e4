-- late_arrival_report: rows landing more than 28 days after the sale day, per landing date.
SELECT zone_date, count(*) AS rows, count(*) FILTER (WHERE lag > 28) AS late, CAST(max(lag) AS INTEGER) AS max_lag
FROM (SELECT DISTINCT ON (arrival_seq) zone_date, zone_date - (CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END) AS lag FROM sales_history WHERE (CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END) IS NOT NULL)
GROUP BY zone_date
