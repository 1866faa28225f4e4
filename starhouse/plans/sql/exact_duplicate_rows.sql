-- exact_duplicate_rows: rows stored more than once per feed table.
SELECT 'sales_history' AS table_name, CAST(arrival_seq AS VARCHAR) AS row_id, count(*) AS copies FROM sales_history GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'properties', CAST(arrival_seq AS VARCHAR), count(*) FROM properties GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'dwelling_interiors', CAST(arrival_seq AS VARCHAR), count(*) FROM dwelling_interiors GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'landing_pages', object_key, count(*) FROM landing_pages GROUP BY ALL HAVING count(*) > 1
