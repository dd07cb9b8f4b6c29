SELECT crawl_id, row_number() OVER (PARTITION BY crawl_id ORDER BY page_no, entry_no) AS url_no, page_no, url,
       row_number() OVER (PARTITION BY crawl_id, url ORDER BY page_no, entry_no) > 1 AS is_repeat
FROM {{listed_urls}}
