-- conform_to_declared_schema: primary-key and text-length violations of the property dimension.
WITH props_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY propertyKey ORDER BY arrival_seq) AS rn FROM properties) WHERE rn = 1),
dim_property AS (SELECT p.propertyKey, CASE WHEN regexp_matches(trim(p.realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(p.realEstatePropertyCode) AS BIGINT) END AS realEstatePropertyCode, coalesce(p.propertyClassTypeDsc, 'Not Applicable') AS propertyClassTypeDsc, coalesce(p.legalDsc, 'Not Applicable') AS legalDsc, p.lotSizeQty, coalesce(p.propertyStreetNbrNameText, 'Not Applicable') AS propertyStreetNbrNameText, coalesce(p.propertyUnitNbr, 'Not Applicable') AS propertyUnitNbr, coalesce(p.propertyCityName, 'Not Applicable') AS propertyCityName, coalesce(p.propertyZipCode, 'Not Applicable') AS propertyZipCode, c.propertyClassTypeKey, c.propertyClassTypeCode, p.arrival_seq FROM props_first p LEFT JOIN property_classes c ON coalesce(p.propertyClassTypeDsc, 'Not Applicable') = c.propertyClassTypeDsc)
SELECT 'duplicate_key' AS kind, 'propertyKey' AS column_name, propertyKey FROM dim_property WHERE propertyKey IS NOT NULL GROUP BY propertyKey HAVING count(*) > 1
UNION ALL SELECT 'null_key', 'propertyKey', propertyKey FROM dim_property WHERE propertyKey IS NULL
UNION ALL SELECT 'too_long', 'propertyClassTypeDsc', propertyKey FROM dim_property WHERE length(propertyClassTypeDsc) > 255
UNION ALL SELECT 'too_long', 'legalDsc', propertyKey FROM dim_property WHERE length(legalDsc) > 255
UNION ALL SELECT 'too_long', 'propertyStreetNbrNameText', propertyKey FROM dim_property WHERE length(propertyStreetNbrNameText) > 255
UNION ALL SELECT 'too_long', 'propertyUnitNbr', propertyKey FROM dim_property WHERE length(propertyUnitNbr) > 255
UNION ALL SELECT 'too_long', 'propertyCityName', propertyKey FROM dim_property WHERE length(propertyCityName) > 255
UNION ALL SELECT 'too_long', 'propertyZipCode', propertyKey FROM dim_property WHERE length(propertyZipCode) > 255
UNION ALL SELECT 'too_long', 'propertyClassTypeCode', propertyKey FROM dim_property WHERE length(propertyClassTypeCode) > 255
