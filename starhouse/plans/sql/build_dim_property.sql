-- build_dim_property: the property dimension.
WITH props_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY propertyKey ORDER BY arrival_seq) AS rn FROM properties) WHERE rn = 1),
dim_property AS (SELECT p.propertyKey, CASE WHEN regexp_matches(trim(p.realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(p.realEstatePropertyCode) AS BIGINT) END AS realEstatePropertyCode, coalesce(p.propertyClassTypeDsc, 'Not Applicable') AS propertyClassTypeDsc, coalesce(p.legalDsc, 'Not Applicable') AS legalDsc, p.lotSizeQty, coalesce(p.propertyStreetNbrNameText, 'Not Applicable') AS propertyStreetNbrNameText, coalesce(p.propertyUnitNbr, 'Not Applicable') AS propertyUnitNbr, coalesce(p.propertyCityName, 'Not Applicable') AS propertyCityName, coalesce(p.propertyZipCode, 'Not Applicable') AS propertyZipCode, c.propertyClassTypeKey, c.propertyClassTypeCode, p.arrival_seq FROM props_first p LEFT JOIN property_classes c ON coalesce(p.propertyClassTypeDsc, 'Not Applicable') = c.propertyClassTypeDsc)
SELECT * EXCLUDE (arrival_seq) FROM dim_property
