-- load_declared_warehouse: rows loaded into the declared tables, and rows refused by reason.
WITH kept AS (SELECT * REPLACE (coalesce(salesTypeCode, 'Not Applicable') AS salesTypeCode, coalesce(salesTypeDsc, 'Not Applicable') AS salesTypeDsc), TRY_CAST(substr(saleDate, 1, 10) AS DATE) AS sale_day FROM sales_history WHERE regexp_matches(saleDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(substr(saleDate, 1, 10) AS DATE) > DATE '1980-01-01' QUALIFY row_number() OVER (PARTITION BY salesHistoryKey ORDER BY arrival_seq) = 1),
types AS (SELECT salesTypeCode, salesTypeDsc, min(arrival_seq) AS key FROM kept GROUP BY ALL),
props AS (SELECT * FROM properties QUALIFY row_number() OVER (PARTITION BY propertyKey ORDER BY arrival_seq) = 1),
floors AS (SELECT * FROM dwelling_interiors QUALIFY row_number() OVER (PARTITION BY improvementInteriorKey ORDER BY arrival_seq) = 1),
offered AS (
  SELECT 'dim_sale_date' AS table_name, CAST(replace(saleDateKey, ',', '') AS BIGINT) AS key, 0 AS longest FROM sale_calendar
  UNION ALL SELECT 'dim_sales_type', key, greatest(length(salesTypeCode), length(salesTypeDsc)) FROM types
  UNION ALL SELECT 'dim_property_class', propertyClassTypeKey, greatest(length(propertyClassTypeCode), length(propertyClassTypeDsc)) FROM property_classes
  UNION ALL SELECT 'dim_dwellings_interior', improvementInteriorKey, coalesce(length(floorNbr), 0) FROM floors
  UNION ALL SELECT 'dim_property', p.propertyKey, greatest(coalesce(length(legalDsc), 0), coalesce(length(propertyStreetNbrNameText), 0), coalesce(length(propertyUnitNbr), 0), coalesce(length(propertyCityName), 0), coalesce(length(propertyZipCode), 0)) FROM props p LEFT JOIN property_classes c ON coalesce(p.propertyClassTypeDsc, 'Not Applicable') = c.propertyClassTypeDsc
  UNION ALL SELECT 'fact_sales', k.salesHistoryKey, 0 FROM kept k JOIN types t USING (salesTypeCode)),
judged AS (SELECT table_name, CASE WHEN key IS NULL THEN 'null_key' WHEN longest > 255 THEN 'too_long' WHEN row_number() OVER (PARTITION BY table_name, key, longest > 255 ORDER BY 1) > 1 THEN 'repeated_key' ELSE 'loaded' END AS outcome FROM offered)
SELECT table_name, count(*) AS offered, count(*) FILTER (outcome = 'loaded') AS loaded, count(*) FILTER (outcome = 'null_key') AS null_key, count(*) FILTER (outcome = 'too_long') AS too_long, count(*) FILTER (outcome = 'repeated_key') AS repeated_key
FROM judged GROUP BY table_name
