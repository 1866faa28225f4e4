-- interiors_without_property: floor records whose parcel code matches no property.
WITH i AS (SELECT improvementInteriorKey, CASE WHEN regexp_matches(trim(realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(realEstatePropertyCode) AS BIGINT) END AS code FROM dwelling_interiors),
p AS (SELECT DISTINCT CASE WHEN regexp_matches(trim(realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(realEstatePropertyCode) AS BIGINT) END AS code FROM properties),
first AS (SELECT improvementInteriorKey, arg_min_null(realEstatePropertyCode, arrival_seq) AS code_text FROM dwelling_interiors GROUP BY 1)
SELECT improvementInteriorKey, code_text FROM first
WHERE improvementInteriorKey NOT IN (SELECT i.improvementInteriorKey FROM i JOIN p ON i.code = p.code)
