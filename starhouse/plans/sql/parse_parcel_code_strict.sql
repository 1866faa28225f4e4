-- parse_parcel_code_strict: parcel code text as integers.
SELECT realEstatePropertyCode, CASE WHEN regexp_matches(trim(realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(realEstatePropertyCode) AS BIGINT) END AS code_num,
       coalesce((CASE WHEN regexp_matches(trim(realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(realEstatePropertyCode) AS BIGINT) END) IS NOT NULL, false) AS ok
FROM (SELECT DISTINCT realEstatePropertyCode FROM properties)
