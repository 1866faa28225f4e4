-- sale_date_cutoff: sales after 1980-01-01.
SELECT salesHistoryKey, saleDate, arrival_seq FROM sales_history WHERE (CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END) > DATE '1980-01-01'
