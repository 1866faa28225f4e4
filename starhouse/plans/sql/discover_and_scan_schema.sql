-- discover_and_scan_schema: row count of each feed table.
SELECT 'sales_history' AS table_name, count(*) AS rows FROM sales_history UNION ALL
SELECT 'properties', count(*) FROM properties UNION ALL
SELECT 'dwelling_interiors', count(*) FROM dwelling_interiors UNION ALL
SELECT 'property_classes', count(*) FROM property_classes UNION ALL
SELECT 'sale_calendar', count(*) FROM sale_calendar
