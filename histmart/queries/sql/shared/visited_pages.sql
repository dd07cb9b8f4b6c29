WITH RECURSIVE readable AS MATERIALIZED (SELECT * FROM {{pages}} WHERE document IS NOT NULL),
walk AS (
    SELECT p.*, 1 AS page_no, [p.uri] AS visited
    FROM crawl_runs c JOIN readable p ON p.crawl_id = c.crawl_id AND p.uri = c.start_uri
    UNION ALL
    SELECT p.*, w.page_no + 1, list_append(w.visited, p.uri)
    FROM walk w JOIN readable p ON p.crawl_id = w.crawl_id AND p.uri = w.next_uri
    WHERE NOT list_contains(w.visited, p.uri)
)
SELECT * EXCLUDE (visited) FROM walk
