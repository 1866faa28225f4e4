-- summary_statistics: count, mean, std, min, quartiles and max of the interior measures.
WITH l AS (SELECT 'baseAreaSquareFeetQty' AS column_name, CAST(baseAreaSquareFeetQty AS DOUBLE) AS value FROM dwelling_interiors
UNION ALL SELECT 'bedroomCnt' AS column_name, CAST(bedroomCnt AS DOUBLE) AS value FROM dwelling_interiors
UNION ALL SELECT 'finishedAreaSquareFeetQty' AS column_name, CAST(finishedAreaSquareFeetQty AS DOUBLE) AS value FROM dwelling_interiors
UNION ALL SELECT 'twoFixtureBathroomCnt' AS column_name, CAST(twoFixtureBathroomCnt AS DOUBLE) AS value FROM dwelling_interiors
UNION ALL SELECT 'threeFixtureBathroomCnt' AS column_name, CAST(threeFixtureBathroomCnt AS DOUBLE) AS value FROM dwelling_interiors
UNION ALL SELECT 'fourFixtureBathroomCnt' AS column_name, CAST(fourFixtureBathroomCnt AS DOUBLE) AS value FROM dwelling_interiors
UNION ALL SELECT 'fiveFixtureBathroomCnt' AS column_name, CAST(fiveFixtureBathroomCnt AS DOUBLE) AS value FROM dwelling_interiors
UNION ALL SELECT 'floorKey' AS column_name, CAST(floorKey AS DOUBLE) AS value FROM dwelling_interiors)
SELECT column_name, count(value) AS count, avg(value) AS mean, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM l GROUP BY column_name
