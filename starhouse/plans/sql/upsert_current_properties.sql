-- upsert_current_properties: latest arrival per property.
SELECT propertyKey, lotSizeQty, propertyClassTypeDsc, zone_date, arrival_seq
FROM (SELECT *, row_number() OVER (PARTITION BY propertyKey ORDER BY arrival_seq DESC) AS rn FROM properties) WHERE rn = 1
