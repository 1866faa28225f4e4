-- upsert_current_sales: latest arrival per sale key with its version count.
SELECT salesHistoryKey, propertyKey, salesTypeCode, saleAmt, saleDate, zone_date, arrival_seq, version_count
FROM (SELECT *, row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq DESC) AS rn,
             count(DISTINCT arrival_seq) OVER (PARTITION BY salesHistoryKey) AS version_count FROM sales_history)
WHERE rn = 1
