-- build_dim_sale_date: the date dimension.
WITH dim_sale_date AS (SELECT CAST(replace(saleDateKey, ',', '') AS BIGINT) AS saleDateKey, CAST(saleDate AS DATE) AS saleDate, year, Month, day, weekday, quarter FROM sale_calendar)
SELECT * FROM dim_sale_date
