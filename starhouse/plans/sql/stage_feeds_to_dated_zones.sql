-- stage_feeds_to_dated_zones: rows staged per zone and feed.
SELECT z.zone, t.feed, t.rows FROM (VALUES ('landing'), ('working')) AS z(zone),
  (SELECT 'sales_history' AS feed, count(*) AS rows FROM sales_history UNION ALL
   SELECT 'properties', count(*) FROM properties UNION ALL
   SELECT 'dwelling_interiors', count(*) FROM dwelling_interiors UNION ALL
   SELECT 'property_classes', count(*) FROM property_classes) AS t
