-- drop_all_null_columns: columns kept (not NULL in every row) among the 2024-04-01 sales rows.
SELECT column_name, non_null > 0 AS kept FROM (
  UNPIVOT (SELECT count(salesHistoryKey) AS salesHistoryKey, count(propertyKey) AS propertyKey,
                  count(realEstatePropertyCode) AS realEstatePropertyCode, count(salesTypeCode) AS salesTypeCode,
                  count(salesTypeDsc) AS salesTypeDsc, count(saleAmt) AS saleAmt, count(saleDate) AS saleDate,
                  count(zone_date) AS zone_date, count(arrival_seq) AS arrival_seq
           FROM sales_history WHERE zone_date = DATE '2024-04-01')
  ON COLUMNS(*) INTO NAME column_name VALUE non_null)
