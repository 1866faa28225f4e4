-- build_dim_sales_type: the sale type dimension.
WITH sales_d AS (SELECT *, CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END AS sale_day FROM sales_history),
kept AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq) AS rn FROM sales_d WHERE sale_day > DATE '1980-01-01') WHERE rn = 1),
clean AS (SELECT * REPLACE (coalesce(salesTypeCode, 'Not Applicable') AS salesTypeCode, coalesce(salesTypeDsc, 'Not Applicable') AS salesTypeDsc) FROM kept),
dim_sales_type AS (SELECT salesTypeCode, salesTypeDsc, CAST(row_number() OVER (ORDER BY min(arrival_seq)) AS BIGINT) AS salesTypeKey FROM clean GROUP BY salesTypeCode, salesTypeDsc)
SELECT * FROM dim_sales_type
