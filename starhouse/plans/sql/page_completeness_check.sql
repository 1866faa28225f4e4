-- page_completeness_check: expected page offsets that are missing, failed or unreadable.
WITH pages AS (SELECT DISTINCT ON (object_key) * FROM landing_pages ORDER BY object_key),
good_pages AS (SELECT * FROM pages WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND NOT EXISTS (SELECT 1 FROM unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS u(e) WHERE json_type(u.e) <> 'OBJECT'))
, span AS (SELECT feed, zone_date, min(page_skip) AS lo, max(page_skip) AS hi, min(page_top) AS top FROM pages GROUP BY 1, 2),
expected AS (SELECT feed, zone_date, unnest(range(lo, hi + 1, top)) AS page_skip FROM span),
state AS (SELECT p.feed, p.zone_date, p.page_skip,
                 CASE WHEN p.http_status <> 200 THEN 'http_error'
                      WHEN g.object_key IS NULL THEN 'unreadable' END AS problem
          FROM pages p LEFT JOIN good_pages g ON p.object_key = g.object_key)
SELECT e.feed, e.zone_date, e.page_skip, min(CASE WHEN s.page_skip IS NULL THEN 'missing' ELSE s.problem END) AS problem
FROM expected e LEFT JOIN state s ON e.feed = s.feed AND e.zone_date = s.zone_date AND e.page_skip = s.page_skip
GROUP BY ALL HAVING min(CASE WHEN s.page_skip IS NULL THEN 'missing' ELSE s.problem END) IS NOT NULL
