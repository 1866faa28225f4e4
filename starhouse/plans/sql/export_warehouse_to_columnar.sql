-- export_warehouse_to_columnar: rows copied per star table.
WITH sales_d AS (SELECT *, CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END AS sale_day FROM sales_history),
kept AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq) AS rn FROM sales_d WHERE sale_day > DATE '1980-01-01') WHERE rn = 1),
clean AS (SELECT * REPLACE (coalesce(salesTypeCode, 'Not Applicable') AS salesTypeCode, coalesce(salesTypeDsc, 'Not Applicable') AS salesTypeDsc) FROM kept),
dim_sales_type AS (SELECT salesTypeCode, salesTypeDsc, CAST(row_number() OVER (ORDER BY min(arrival_seq)) AS BIGINT) AS salesTypeKey FROM clean GROUP BY salesTypeCode, salesTypeDsc),
dim_sale_date AS (SELECT CAST(replace(saleDateKey, ',', '') AS BIGINT) AS saleDateKey, CAST(saleDate AS DATE) AS saleDate, year, Month, day, weekday, quarter FROM sale_calendar),
fact_sales AS (SELECT DATE '2024-04-01' AS etlDate, CAST(row_number() OVER (ORDER BY c.arrival_seq, t.salesTypeKey, d.saleDateKey) - 1 AS BIGINT) AS salesHistorySurKey, c.salesHistoryKey, CASE WHEN regexp_matches(trim(c.realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(c.realEstatePropertyCode) AS BIGINT) END AS realEstatePropertyCode, c.propertyKey, t.salesTypeKey, d.saleDateKey, c.saleAmt, c.sale_day FROM clean c LEFT JOIN dim_sales_type t ON c.salesTypeCode = t.salesTypeCode LEFT JOIN dim_sale_date d ON c.sale_day = d.saleDate),
props_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY propertyKey ORDER BY arrival_seq) AS rn FROM properties) WHERE rn = 1),
dim_property AS (SELECT p.propertyKey, CASE WHEN regexp_matches(trim(p.realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(p.realEstatePropertyCode) AS BIGINT) END AS realEstatePropertyCode, coalesce(p.propertyClassTypeDsc, 'Not Applicable') AS propertyClassTypeDsc, coalesce(p.legalDsc, 'Not Applicable') AS legalDsc, p.lotSizeQty, coalesce(p.propertyStreetNbrNameText, 'Not Applicable') AS propertyStreetNbrNameText, coalesce(p.propertyUnitNbr, 'Not Applicable') AS propertyUnitNbr, coalesce(p.propertyCityName, 'Not Applicable') AS propertyCityName, coalesce(p.propertyZipCode, 'Not Applicable') AS propertyZipCode, c.propertyClassTypeKey, c.propertyClassTypeCode, p.arrival_seq FROM props_first p LEFT JOIN property_classes c ON coalesce(p.propertyClassTypeDsc, 'Not Applicable') = c.propertyClassTypeDsc),
dim_dwellings_interior AS (SELECT improvementInteriorKey, CASE WHEN regexp_matches(trim(realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(realEstatePropertyCode) AS BIGINT) END AS realEstatePropertyCode, baseAreaSquareFeetQty, bedroomCnt, finishedAreaSquareFeetQty, twoFixtureBathroomCnt, threeFixtureBathroomCnt, fourFixtureBathroomCnt, fiveFixtureBathroomCnt, coalesce(floorNbr, 'Not Applicable') AS floorNbr, floorKey, DATE '2200-12-31' AS expirationDate, DATE '2024-04-01' AS effectiveDate, CAST(row_number() OVER (ORDER BY arrival_seq) - 1 AS BIGINT) AS dwellingsInteriorSurKey FROM (SELECT *, row_number() OVER (PARTITION BY improvementInteriorKey ORDER BY arrival_seq) AS rn FROM dwelling_interiors) WHERE rn = 1)
SELECT 'dim_sale_date' AS table_name, count(*) AS rows FROM dim_sale_date
UNION ALL SELECT 'dim_sales_type', count(*) FROM dim_sales_type
UNION ALL SELECT 'dim_property_class', count(*) FROM property_classes
UNION ALL SELECT 'dim_dwellings_interior', count(*) FROM dim_dwellings_interior
UNION ALL SELECT 'dim_property', count(*) FROM dim_property
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
