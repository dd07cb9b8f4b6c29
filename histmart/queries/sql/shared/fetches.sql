-- Every listed url with its latest answer, typed, and the time of its crawl.
WITH answers AS (
    SELECT *, count(*) OVER (PARTITION BY crawl_id, url) AS attempts FROM detail_responses
    QUALIFY row_number() OVER (PARTITION BY crawl_id, url ORDER BY response_id DESC) = 1
), texts AS (
    SELECT crawl_id, url, run_at AS stamp_time, response_id, attempts, status, body
    FROM {{listed_urls}} JOIN crawl_runs USING (crawl_id) LEFT JOIN answers USING (crawl_id, url)
)
SELECT * FROM {{documents}}
