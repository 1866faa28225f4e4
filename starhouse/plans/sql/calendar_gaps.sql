-- calendar_gaps: days inside the calendar's span that it does not hold.
WITH dim_sale_date AS (SELECT CAST(replace(saleDateKey, ',', '') AS BIGINT) AS saleDateKey, CAST(saleDate AS DATE) AS saleDate, year, Month, day, weekday, quarter FROM sale_calendar)
, span AS (SELECT min(saleDate) AS lo, max(saleDate) AS hi FROM dim_sale_date),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS saleDateKey, d AS saleDate, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS Month, CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) - 1 AS INTEGER) AS weekday,
       CAST(quarter(d) AS INTEGER) AS quarter
FROM days WHERE d NOT IN (SELECT saleDate FROM dim_sale_date)
