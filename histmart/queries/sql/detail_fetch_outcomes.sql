SELECT DISTINCT crawl_id, url, coalesce(attempts, 0) AS attempts, status,
       CASE WHEN response_id IS NULL THEN 'unanswered' WHEN body IS NULL THEN 'no_body'
            WHEN document IS NULL THEN 'not_json' WHEN id IS NULL THEN 'no_id' ELSE 'ok' END AS outcome,
       id
FROM {{fetches}}
