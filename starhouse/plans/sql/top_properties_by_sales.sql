-- top_properties_by_sales: the 100 properties with the most sales.
WITH sales_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq) AS rn FROM sales_history) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, propertyKey) AS INTEGER) AS rank, propertyKey, sales, total_amt
FROM (SELECT propertyKey, count(*) AS sales, CAST(sum(saleAmt) AS DECIMAL(38,2)) AS total_amt FROM sales_first GROUP BY 1)
ORDER BY sales DESC, propertyKey LIMIT 100
