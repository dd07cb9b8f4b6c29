-- The lines of finished files, with their stamp's time and their declared fields.
WITH stamped AS (
    SELECT *, regexp_extract(file_path, 'current_timestamp=([^/]*)/', 1) AS stamp
    FROM landing_lines WHERE file_path LIKE '%.json'
), texts AS {{timed}}
SELECT * FROM {{documents}}
