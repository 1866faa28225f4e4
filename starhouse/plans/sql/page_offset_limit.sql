-- page_offset_limit: rows 101..10100 of the sales feed in arrival order.
SELECT position, salesHistoryKey, arrival_seq
FROM (SELECT CAST(row_number() OVER (ORDER BY arrival_seq) AS BIGINT) AS position, salesHistoryKey, arrival_seq FROM sales_history)
WHERE position > 100 AND position <= 10100
