-- revised_sales: sale keys re-sent with another amount or type.
WITH v AS (SELECT DISTINCT ON (arrival_seq) * FROM sales_history)
SELECT salesHistoryKey, count(*) AS versions, arg_min_null(saleAmt, arrival_seq) AS first_amt, arg_max_null(saleAmt, arrival_seq) AS last_amt,
       arg_min_null(salesTypeCode, arrival_seq) AS first_type, arg_max_null(salesTypeCode, arrival_seq) AS last_type,
       arg_max_null(zone_date, arrival_seq) AS last_zone_date
FROM v GROUP BY salesHistoryKey
HAVING count(DISTINCT (coalesce(CAST(saleAmt AS VARCHAR), '<null>'), coalesce(salesTypeCode, '<null>'))) > 1
