-- sale_day_from_text: wall-clock day of each sale timestamp text.
SELECT DISTINCT saleDate, CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END AS sale_day FROM sales_history WHERE saleDate IS NOT NULL
