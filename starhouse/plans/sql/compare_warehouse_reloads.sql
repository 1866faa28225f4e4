-- compare_warehouse_reloads: rows per star table after two landing dates, and how many were removed and added.
WITH days AS (SELECT 0 AS v, DATE '2024-03-25' AS d UNION ALL SELECT 1, DATE '2024-04-01'),
sales AS (SELECT v, s.* FROM sales_history s JOIN days ON zone_date <= d QUALIFY row_number() OVER (PARTITION BY v, salesHistoryKey ORDER BY arrival_seq DESC) = 1),
props AS (SELECT v, s.* FROM properties s JOIN days ON zone_date <= d QUALIFY row_number() OVER (PARTITION BY v, propertyKey ORDER BY arrival_seq DESC) = 1),
floors AS (SELECT v, s.* FROM dwelling_interiors s JOIN days ON zone_date <= d QUALIFY row_number() OVER (PARTITION BY v, improvementInteriorKey ORDER BY arrival_seq DESC) = 1),
clean AS (SELECT * REPLACE (coalesce(salesTypeCode, 'Not Applicable') AS salesTypeCode, coalesce(salesTypeDsc, 'Not Applicable') AS salesTypeDsc), CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END AS sale_day FROM sales WHERE CASE WHEN regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(saleDate, 1, 10) AS DATE) END > DATE '1980-01-01'),
types AS (SELECT DISTINCT v, salesTypeCode, salesTypeDsc FROM clean),
calendar AS (SELECT CAST(replace(saleDateKey, ',', '') AS BIGINT) AS saleDateKey, CAST(saleDate AS DATE) AS saleDate, year, Month, day, weekday, quarter FROM sale_calendar),
all_rows AS (
SELECT 'dim_sale_date' AS table_name, v, CAST(c AS VARCHAR) AS r FROM calendar c, days
UNION ALL SELECT 'dim_sales_type', v, CAST({'a': salesTypeCode, 'b': salesTypeDsc} AS VARCHAR) FROM types
UNION ALL SELECT 'dim_property_class', v, CAST(c AS VARCHAR) FROM property_classes c, days
UNION ALL SELECT 'dim_dwellings_interior', v, CAST({'k': improvementInteriorKey, 'c': CASE WHEN regexp_matches(trim(realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(realEstatePropertyCode) AS BIGINT) END, 'n': [baseAreaSquareFeetQty, bedroomCnt, finishedAreaSquareFeetQty, twoFixtureBathroomCnt, threeFixtureBathroomCnt, fourFixtureBathroomCnt, fiveFixtureBathroomCnt, floorKey], 'f': coalesce(floorNbr, 'Not Applicable')} AS VARCHAR) FROM floors
UNION ALL SELECT 'dim_property', v, CAST({'k': propertyKey, 'c': CASE WHEN regexp_matches(trim(realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(realEstatePropertyCode) AS BIGINT) END, 't': [coalesce(x, 'Not Applicable') FOR x IN [p.propertyClassTypeDsc, legalDsc, propertyStreetNbrNameText, propertyUnitNbr, propertyCityName, propertyZipCode]], 'l': lotSizeQty, 'ck': c.propertyClassTypeKey, 'cc': c.propertyClassTypeCode} AS VARCHAR) FROM props p LEFT JOIN property_classes c ON coalesce(p.propertyClassTypeDsc, 'Not Applicable') = c.propertyClassTypeDsc
UNION ALL SELECT 'fact_sales', s.v, CAST({'k': salesHistoryKey, 'c': CASE WHEN regexp_matches(trim(realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(realEstatePropertyCode) AS BIGINT) END, 'p': propertyKey, 't': t.salesTypeCode, 'td': t.salesTypeDsc, 'd': c.saleDateKey, 'a': saleAmt} AS VARCHAR) FROM clean s LEFT JOIN types t ON s.v = t.v AND s.salesTypeCode = t.salesTypeCode LEFT JOIN calendar c ON s.sale_day = c.saleDate),
counted AS (SELECT table_name, r, count(*) FILTER (v = 0) AS b, count(*) FILTER (v = 1) AS a FROM all_rows GROUP BY table_name, r)
SELECT table_name, CAST(sum(b) AS BIGINT) AS rows_before, CAST(sum(a) AS BIGINT) AS rows_after, CAST(sum(greatest(b - a, 0)) AS BIGINT) AS removed, CAST(sum(greatest(a - b, 0)) AS BIGINT) AS added FROM counted GROUP BY table_name
