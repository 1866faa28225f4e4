-- stream_sales_counts_by_landing_date: new sale keys, revisions and new amount per landing date.
WITH v AS (SELECT DISTINCT ON (arrival_seq) * FROM sales_history),
f AS (SELECT *, arrival_seq = min(arrival_seq) OVER (PARTITION BY salesHistoryKey) AS is_first FROM v)
SELECT zone_date, count(*) FILTER (WHERE is_first) AS new_keys, count(*) FILTER (WHERE NOT is_first) AS revisions,
       CAST(sum(saleAmt) FILTER (WHERE is_first) AS DECIMAL(38,2)) AS new_amt
FROM f GROUP BY zone_date
