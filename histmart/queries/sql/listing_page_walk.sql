SELECT crawl_id, page_no, uri, next_uri,
       coalesce(json_array_length(document -> 'results'), 0)::INT AS entry_count
FROM {{visited_pages}}
