-- Adds `document` to the rows of `texts`: the body if it is a JSON object.
SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS document
FROM texts
