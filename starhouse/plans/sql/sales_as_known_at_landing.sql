-- sales_as_known_at_landing: each sale with its property and floors as the feeds held them at its landing date.
WITH sales_d AS (SELECT *, CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END AS sale_day FROM sales_history),
kept AS (SELECT *, zone_date AS landed FROM sales_d WHERE sale_day > DATE '1980-01-01' QUALIFY row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq) = 1),
days AS (SELECT DISTINCT landed FROM kept),
props AS (SELECT landed, p.* FROM days JOIN properties p ON p.zone_date <= landed QUALIFY row_number() OVER (PARTITION BY landed, propertyKey ORDER BY arrival_seq DESC) = 1),
floors AS (SELECT landed, i.* FROM days JOIN dwelling_interiors i ON i.zone_date <= landed QUALIFY row_number() OVER (PARTITION BY landed, improvementInteriorKey ORDER BY arrival_seq DESC) = 1),
sums AS (SELECT landed, CASE WHEN regexp_matches(trim(realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(realEstatePropertyCode) AS BIGINT) END AS code, CAST(sum(bedroomCnt) AS BIGINT) AS bedrooms, CAST(sum(finishedAreaSquareFeetQty) AS BIGINT) AS finished_area FROM floors GROUP BY ALL)
SELECT k.salesHistoryKey, k.landed, k.saleAmt, p.propertyClassTypeDsc, p.lotSizeQty, s.bedrooms, s.finished_area
FROM kept k LEFT JOIN props p ON k.propertyKey = p.propertyKey AND k.landed = p.landed
LEFT JOIN sums s ON s.landed = k.landed AND s.code = CASE WHEN regexp_matches(trim(p.realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(p.realEstatePropertyCode) AS BIGINT) END
