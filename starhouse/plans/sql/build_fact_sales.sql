-- build_fact_sales: the sales fact.
WITH sales_d AS (SELECT *, CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END AS sale_day FROM sales_history),
kept AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq) AS rn FROM sales_d WHERE sale_day > DATE '1980-01-01') WHERE rn = 1),
clean AS (SELECT * REPLACE (coalesce(salesTypeCode, 'Not Applicable') AS salesTypeCode, coalesce(salesTypeDsc, 'Not Applicable') AS salesTypeDsc) FROM kept),
dim_sales_type AS (SELECT salesTypeCode, salesTypeDsc, CAST(row_number() OVER (ORDER BY min(arrival_seq)) AS BIGINT) AS salesTypeKey FROM clean GROUP BY salesTypeCode, salesTypeDsc),
dim_sale_date AS (SELECT CAST(replace(saleDateKey, ',', '') AS BIGINT) AS saleDateKey, CAST(saleDate AS DATE) AS saleDate, year, Month, day, weekday, quarter FROM sale_calendar),
fact_sales AS (SELECT DATE '2024-04-01' AS etlDate, CAST(row_number() OVER (ORDER BY c.arrival_seq, t.salesTypeKey, d.saleDateKey) - 1 AS BIGINT) AS salesHistorySurKey, c.salesHistoryKey, CASE WHEN regexp_matches(trim(c.realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(c.realEstatePropertyCode) AS BIGINT) END AS realEstatePropertyCode, c.propertyKey, t.salesTypeKey, d.saleDateKey, c.saleAmt, c.sale_day FROM clean c LEFT JOIN dim_sales_type t ON c.salesTypeCode = t.salesTypeCode LEFT JOIN dim_sale_date d ON c.sale_day = d.saleDate)
SELECT * EXCLUDE (sale_day) FROM fact_sales
