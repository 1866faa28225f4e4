-- fill_missing_text: properties with NULL text replaced.
SELECT propertyKey, coalesce(realEstatePropertyCode, 'Not Applicable') AS realEstatePropertyCode,
       coalesce(propertyClassTypeCode, 'Not Applicable') AS propertyClassTypeCode, coalesce(propertyClassTypeDsc, 'Not Applicable') AS propertyClassTypeDsc,
       coalesce(legalDsc, 'Not Applicable') AS legalDsc, lotSizeQty, coalesce(propertyStreetNbrNameText, 'Not Applicable') AS propertyStreetNbrNameText,
       coalesce(propertyUnitNbr, 'Not Applicable') AS propertyUnitNbr, coalesce(propertyCityName, 'Not Applicable') AS propertyCityName,
       coalesce(propertyZipCode, 'Not Applicable') AS propertyZipCode, zone_date, arrival_seq
FROM properties
