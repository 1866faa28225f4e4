-- incremental_fact_load: the sales fact after one load per landing date.
WITH sales_d AS (SELECT *, CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END AS sale_day FROM sales_history),
kept AS (SELECT * FROM sales_d WHERE sale_day > DATE '1980-01-01' QUALIFY row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq) = 1),
clean AS (SELECT * REPLACE (coalesce(salesTypeCode, 'Not Applicable') AS salesTypeCode, coalesce(salesTypeDsc, 'Not Applicable') AS salesTypeDsc) FROM kept),
pairs AS (SELECT salesTypeCode, salesTypeDsc, zone_date AS known, arrival_seq FROM clean QUALIFY row_number() OVER (PARTITION BY salesTypeCode, salesTypeDsc ORDER BY zone_date, arrival_seq) = 1),
types AS (SELECT *, row_number() OVER (ORDER BY known, arrival_seq) AS salesTypeKey FROM pairs),
dates AS (SELECT CAST(replace(saleDateKey, ',', '') AS BIGINT) AS saleDateKey, CAST(saleDate AS DATE) AS day FROM sale_calendar)
SELECT c.zone_date AS etlDate, row_number() OVER (ORDER BY c.zone_date, c.arrival_seq, t.salesTypeKey, d.saleDateKey) - 1 AS salesHistorySurKey, c.salesHistoryKey, CASE WHEN regexp_matches(trim(c.realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(c.realEstatePropertyCode) AS BIGINT) END AS realEstatePropertyCode, c.propertyKey, t.salesTypeKey, d.saleDateKey, c.saleAmt
FROM clean c LEFT JOIN types t ON c.salesTypeCode = t.salesTypeCode AND t.known <= c.zone_date LEFT JOIN dates d ON c.sale_day = d.day
