-- property_version_history: validity intervals of property versions.
WITH v AS (SELECT DISTINCT ON (arrival_seq) * FROM properties),
c AS (SELECT *, (row_number() OVER w = 1) OR NOT (
         realEstatePropertyCode IS NOT DISTINCT FROM lag(realEstatePropertyCode) OVER w AND
         propertyClassTypeCode IS NOT DISTINCT FROM lag(propertyClassTypeCode) OVER w AND
         propertyClassTypeDsc IS NOT DISTINCT FROM lag(propertyClassTypeDsc) OVER w AND
         legalDsc IS NOT DISTINCT FROM lag(legalDsc) OVER w AND
         lotSizeQty IS NOT DISTINCT FROM lag(lotSizeQty) OVER w AND
         propertyStreetNbrNameText IS NOT DISTINCT FROM lag(propertyStreetNbrNameText) OVER w AND
         propertyUnitNbr IS NOT DISTINCT FROM lag(propertyUnitNbr) OVER w AND
         propertyCityName IS NOT DISTINCT FROM lag(propertyCityName) OVER w AND
         propertyZipCode IS NOT DISTINCT FROM lag(propertyZipCode) OVER w) AS is_new
      FROM v WINDOW w AS (PARTITION BY propertyKey ORDER BY arrival_seq))
SELECT propertyKey, zone_date AS valid_from,
       coalesce(lead(zone_date) OVER (PARTITION BY propertyKey ORDER BY arrival_seq), DATE '2200-12-31') AS valid_to,
       lead(zone_date) OVER (PARTITION BY propertyKey ORDER BY arrival_seq) IS NULL AS is_current, lotSizeQty
FROM c WHERE is_new
