-- first_arrival_per_key: first-arrived row per sale key.
WITH sales_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq) AS rn FROM sales_history) WHERE rn = 1)
SELECT * FROM sales_first
