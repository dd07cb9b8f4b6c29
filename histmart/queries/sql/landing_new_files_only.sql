SELECT file_path, stamp_time, count(*) AS line_count, count(document) AS document_count,
       stamp_time < TIMESTAMP '2024-07-11' AS is_old_snapshot
FROM {{landed_lines}} WHERE modified_at >= TIMESTAMP '2024-07-11'
GROUP BY file_path, stamp_time
