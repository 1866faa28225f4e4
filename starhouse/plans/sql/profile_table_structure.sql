-- profile_table_structure: structure profile of the property feed.
SELECT column_name, CAST(position AS INTEGER) AS position, data_type, non_null, (SELECT count(*) FROM properties) AS rows FROM (
  SELECT * FROM (VALUES ('propertyKey', 1, 'bigint'), ('realEstatePropertyCode', 2, 'string'), ('propertyClassTypeCode', 3, 'string'),
                        ('propertyClassTypeDsc', 4, 'string'), ('legalDsc', 5, 'string'), ('lotSizeQty', 6, 'int'),
                        ('propertyStreetNbrNameText', 7, 'string'), ('propertyUnitNbr', 8, 'string'), ('propertyCityName', 9, 'string'),
                        ('propertyZipCode', 10, 'string'), ('zone_date', 11, 'date'), ('arrival_seq', 12, 'bigint')) AS m(column_name, position, data_type)
) JOIN (UNPIVOT (SELECT count(propertyKey) AS propertyKey, count(realEstatePropertyCode) AS realEstatePropertyCode,
                        count(propertyClassTypeCode) AS propertyClassTypeCode, count(propertyClassTypeDsc) AS propertyClassTypeDsc,
                        count(legalDsc) AS legalDsc, count(lotSizeQty) AS lotSizeQty, count(propertyStreetNbrNameText) AS propertyStreetNbrNameText,
                        count(propertyUnitNbr) AS propertyUnitNbr, count(propertyCityName) AS propertyCityName,
                        count(propertyZipCode) AS propertyZipCode, count(zone_date) AS zone_date, count(arrival_seq) AS arrival_seq
                 FROM properties) ON COLUMNS(*) INTO NAME column_name VALUE non_null) USING (column_name)
