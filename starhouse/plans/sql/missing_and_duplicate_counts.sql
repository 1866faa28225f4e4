-- missing_and_duplicate_counts: NULL counts per column and duplicate counts per feed table.
SELECT 'sales_history' AS table_name, column_name, nulls, (SELECT count(*) FROM sales_history) AS rows,
       (SELECT count(*) FROM sales_history) - (SELECT count(*) FROM (SELECT DISTINCT salesHistoryKey FROM sales_history)) AS dup_key_rows,
       (SELECT count(*) FROM sales_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_history)) AS dup_rows
FROM (UNPIVOT (SELECT count(*) - count(salesHistoryKey) AS salesHistoryKey, count(*) - count(propertyKey) AS propertyKey, count(*) - count(realEstatePropertyCode) AS realEstatePropertyCode, count(*) - count(salesTypeCode) AS salesTypeCode, count(*) - count(salesTypeDsc) AS salesTypeDsc, count(*) - count(saleAmt) AS saleAmt, count(*) - count(saleDate) AS saleDate, count(*) - count(zone_date) AS zone_date, count(*) - count(arrival_seq) AS arrival_seq FROM sales_history) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'properties' AS table_name, column_name, nulls, (SELECT count(*) FROM properties) AS rows,
       (SELECT count(*) FROM properties) - (SELECT count(*) FROM (SELECT DISTINCT propertyKey FROM properties)) AS dup_key_rows,
       (SELECT count(*) FROM properties) - (SELECT count(*) FROM (SELECT DISTINCT * FROM properties)) AS dup_rows
FROM (UNPIVOT (SELECT count(*) - count(propertyKey) AS propertyKey, count(*) - count(realEstatePropertyCode) AS realEstatePropertyCode, count(*) - count(propertyClassTypeCode) AS propertyClassTypeCode, count(*) - count(propertyClassTypeDsc) AS propertyClassTypeDsc, count(*) - count(legalDsc) AS legalDsc, count(*) - count(lotSizeQty) AS lotSizeQty, count(*) - count(propertyStreetNbrNameText) AS propertyStreetNbrNameText, count(*) - count(propertyUnitNbr) AS propertyUnitNbr, count(*) - count(propertyCityName) AS propertyCityName, count(*) - count(propertyZipCode) AS propertyZipCode, count(*) - count(zone_date) AS zone_date, count(*) - count(arrival_seq) AS arrival_seq FROM properties) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'dwelling_interiors' AS table_name, column_name, nulls, (SELECT count(*) FROM dwelling_interiors) AS rows,
       (SELECT count(*) FROM dwelling_interiors) - (SELECT count(*) FROM (SELECT DISTINCT improvementInteriorKey FROM dwelling_interiors)) AS dup_key_rows,
       (SELECT count(*) FROM dwelling_interiors) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dwelling_interiors)) AS dup_rows
FROM (UNPIVOT (SELECT count(*) - count(improvementInteriorKey) AS improvementInteriorKey, count(*) - count(realEstatePropertyCode) AS realEstatePropertyCode, count(*) - count(baseAreaSquareFeetQty) AS baseAreaSquareFeetQty, count(*) - count(bedroomCnt) AS bedroomCnt, count(*) - count(finishedAreaSquareFeetQty) AS finishedAreaSquareFeetQty, count(*) - count(twoFixtureBathroomCnt) AS twoFixtureBathroomCnt, count(*) - count(threeFixtureBathroomCnt) AS threeFixtureBathroomCnt, count(*) - count(fourFixtureBathroomCnt) AS fourFixtureBathroomCnt, count(*) - count(fiveFixtureBathroomCnt) AS fiveFixtureBathroomCnt, count(*) - count(floorNbr) AS floorNbr, count(*) - count(floorKey) AS floorKey, count(*) - count(zone_date) AS zone_date, count(*) - count(arrival_seq) AS arrival_seq FROM dwelling_interiors) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
