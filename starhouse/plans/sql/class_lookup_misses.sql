-- class_lookup_misses: descriptions matching no class or several.
WITH props_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY propertyKey ORDER BY arrival_seq) AS rn FROM properties) WHERE rn = 1)
, d AS (SELECT coalesce(propertyClassTypeDsc, 'Not Applicable') AS propertyClassTypeDsc, count(*) AS properties FROM props_first GROUP BY 1),
m AS (SELECT propertyClassTypeDsc, count(*) AS matches FROM property_classes GROUP BY 1)
SELECT d.propertyClassTypeDsc, CAST(coalesce(m.matches, 0) AS BIGINT) AS matches, d.properties
FROM d LEFT JOIN m ON d.propertyClassTypeDsc = m.propertyClassTypeDsc
WHERE coalesce(m.matches, 0) <> 1
