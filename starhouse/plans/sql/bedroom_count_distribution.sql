-- bedroom_count_distribution: parcels per bedroom and bathroom totals.
WITH dim_dwellings_interior AS (SELECT improvementInteriorKey, CASE WHEN regexp_matches(trim(realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(realEstatePropertyCode) AS BIGINT) END AS realEstatePropertyCode, baseAreaSquareFeetQty, bedroomCnt, finishedAreaSquareFeetQty, twoFixtureBathroomCnt, threeFixtureBathroomCnt, fourFixtureBathroomCnt, fiveFixtureBathroomCnt, coalesce(floorNbr, 'Not Applicable') AS floorNbr, floorKey, DATE '2200-12-31' AS expirationDate, DATE '2024-04-01' AS effectiveDate, CAST(row_number() OVER (ORDER BY arrival_seq) - 1 AS BIGINT) AS dwellingsInteriorSurKey FROM (SELECT *, row_number() OVER (PARTITION BY improvementInteriorKey ORDER BY arrival_seq) AS rn FROM dwelling_interiors) WHERE rn = 1),
rollup AS (SELECT realEstatePropertyCode AS realestatepropertycode, CAST(sum(bedroomCnt) AS BIGINT) AS bedroomcnt, CAST(sum(twoFixtureBathroomCnt + threeFixtureBathroomCnt + fourFixtureBathroomCnt + fiveFixtureBathroomCnt) AS BIGINT) AS bathroomcnt FROM dim_dwellings_interior GROUP BY realEstatePropertyCode)
SELECT bedroomcnt, bathroomcnt, count(*) AS parcels FROM rollup GROUP BY ALL
