-- append_feed_batches: sales history rows followed by page records.
WITH pages AS (SELECT DISTINCT ON (object_key) * FROM landing_pages ORDER BY object_key),
good_pages AS (SELECT * FROM pages WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND NOT EXISTS (SELECT 1 FROM unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS u(e) WHERE json_type(u.e) <> 'OBJECT')),
records AS (SELECT TRY_CAST(e ->> 'salesHistoryKey' AS BIGINT) AS salesHistoryKey, TRY_CAST(e ->> 'propertyKey' AS BIGINT) AS propertyKey, e ->> 'realEstatePropertyCode' AS realEstatePropertyCode, e ->> 'salesTypeCode' AS salesTypeCode, e ->> 'salesTypeDsc' AS salesTypeDsc, TRY_CAST(e ->> 'saleAmt' AS DECIMAL(18,2)) AS saleAmt, e ->> 'saleDate' AS saleDate, page_skip, CAST(pos - 1 AS INTEGER) AS pos, zone_date FROM (SELECT page_skip, zone_date, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS e, generate_subscripts(CAST(json_extract(body, '$[*]') AS JSON[]), 1) AS pos FROM good_pages))
SELECT 0 AS batch, salesHistoryKey, saleAmt, saleDate, zone_date FROM sales_history
UNION ALL
SELECT 1 AS batch, salesHistoryKey, saleAmt, saleDate, zone_date FROM records
