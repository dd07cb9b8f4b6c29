SELECT * FROM (
    SELECT crawl_id, page_no, generate_subscripts(entries, 1) AS entry_no, unnest(entries).url AS url
    FROM (SELECT *, from_json(document -> 'results', '[{"url": "VARCHAR"}]') AS entries FROM {{visited_pages}})
)
WHERE url IS NOT NULL
