WITH RECURSIVE readable AS MATERIALIZED (
    WITH texts AS (SELECT *, row_number() OVER (PARTITION BY crawl_id, uri ORDER BY page_id) AS attempt FROM listing_pages)
    SELECT crawl_id, uri, attempt, document ->> 'next' AS next_uri,
           from_json(document -> 'results', '[{"url": "VARCHAR"}]') AS entries
    FROM {{parsed}} WHERE document IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_id, uri ORDER BY attempt) = 1
), walk AS (
    SELECT p.*, attempt = 1 AS is_reached_at_once, [p.uri] AS visited
    FROM crawl_runs c JOIN readable p ON p.crawl_id = c.crawl_id AND p.uri = c.start_uri
    UNION ALL
    SELECT p.*, w.is_reached_at_once AND p.attempt = 1, list_append(w.visited, p.uri)
    FROM walk w JOIN readable p ON p.crawl_id = w.crawl_id AND p.uri = w.next_uri
    WHERE NOT list_contains(w.visited, p.uri)
), urls AS (
    SELECT crawl_id, url, bool_or(is_reached_at_once) AS is_listed_at_once
    FROM (SELECT *, unnest(entries).url AS url FROM walk) WHERE url IS NOT NULL GROUP BY ALL
), answers AS (
    WITH texts AS (
        SELECT *, row_number() OVER (PARTITION BY crawl_id, url ORDER BY response_id) AS attempts FROM detail_responses
    )
    SELECT * FROM {{documents}}
    QUALIFY row_number() OVER (PARTITION BY crawl_id, url ORDER BY id IS NULL, if(id IS NULL, -attempts, attempts)) = 1
)
SELECT crawl_id, url, coalesce(attempts, 0) AS attempts,
       CASE WHEN response_id IS NULL THEN 'unanswered' WHEN body IS NULL THEN 'no_body'
            WHEN document IS NULL THEN 'not_json' WHEN id IS NULL THEN 'no_id' ELSE 'ok' END AS outcome,
       CASE WHEN id IS NOT NULL THEN if(is_listed_at_once AND attempts = 1, 'first_run', 'retry') END AS landed_by,
       CASE WHEN id IS NOT NULL THEN run_at END AS stamp_time, id,
       CASE WHEN id IS NOT NULL THEN name END AS name, CASE WHEN id IS NOT NULL THEN weight END AS weight
FROM urls JOIN crawl_runs USING (crawl_id) LEFT JOIN answers USING (crawl_id, url)
