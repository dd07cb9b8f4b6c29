-- The recording that counts for each page.
WITH texts AS (
    SELECT * FROM listing_pages
    QUALIFY row_number() OVER (PARTITION BY crawl_id, uri ORDER BY page_id DESC) = 1
)
SELECT crawl_id, uri, document, document ->> 'next' AS next_uri FROM {{parsed}}
