-- value_properties_by_comparable_sales: area times the median price per area of the five most similar sales.
WITH floors AS (SELECT CASE WHEN regexp_matches(trim(realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(realEstatePropertyCode) AS BIGINT) END AS code, finishedAreaSquareFeetQty AS area FROM dwelling_interiors QUALIFY row_number() OVER (PARTITION BY improvementInteriorKey ORDER BY arrival_seq) = 1),
areas AS (SELECT code, CAST(sum(area) AS BIGINT) AS area FROM floors GROUP BY code HAVING sum(area) > 0),
props AS (SELECT *, CASE WHEN regexp_matches(trim(realEstatePropertyCode), '^[0-9]+$') THEN TRY_CAST(trim(realEstatePropertyCode) AS BIGINT) END AS code FROM properties QUALIFY row_number() OVER (PARTITION BY propertyKey ORDER BY arrival_seq) = 1),
homes AS (SELECT propertyKey, propertyClassTypeDsc AS class, propertyCityName AS city, area FROM props JOIN areas USING (code)),
sold AS (SELECT v.verifiedSaleKey, v.saleDate, v.saleAmt / CAST(h.area AS DOUBLE) AS price, h.* FROM (SELECT DISTINCT * FROM verified_sales) v JOIN homes h USING (propertyKey) WHERE v.saleAmt > 0 AND v.saleDate BETWEEN DATE '2022-04-01' AND DATE '2024-03-31'),
near AS (SELECT h.propertyKey, h.area, s.price FROM homes h JOIN sold s ON h.class = s.class AND h.city = s.city AND h.propertyKey <> s.propertyKey QUALIFY row_number() OVER (PARTITION BY h.propertyKey ORDER BY abs(h.area - s.area), s.saleDate DESC, s.verifiedSaleKey) <= 5)
SELECT propertyKey, area, CAST(count(*) AS INTEGER) AS comparables, area * median(price) AS value FROM near GROUP BY propertyKey, area
