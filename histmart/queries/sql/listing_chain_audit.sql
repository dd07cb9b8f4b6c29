WITH pages AS {{pages}}, visited AS {{visited_pages}}, urls AS {{listed_urls}},
walks AS (
    SELECT crawl_id, count(page_no) AS visited_pages,
           if(count(page_no) = 0, any_value(start_uri), arg_max_null(next_uri, page_no)) AS stop_uri,
           arg_min_null(document -> 'count', page_no) AS declared
    FROM crawl_runs LEFT JOIN visited USING (crawl_id) GROUP BY crawl_id
)
SELECT w.crawl_id,
       CASE WHEN stop_uri IS NULL THEN 'complete' WHEN p.uri IS NULL THEN 'missing'
            WHEN p.document IS NULL THEN 'unreadable' ELSE 'cycle' END AS end_reason,
       visited_pages,
       (SELECT count(*) FROM pages WHERE crawl_id = w.crawl_id) - visited_pages AS unvisited_pages,
       (SELECT count(DISTINCT url) FROM urls WHERE crawl_id = w.crawl_id) AS distinct_urls,
       CASE WHEN json_type(declared) LIKE '%BIGINT' THEN try_cast(declared AS BIGINT) END AS declared_count
FROM walks w LEFT JOIN pages p ON p.crawl_id = w.crawl_id AND p.uri = w.stop_uri
