SELECT field_name, min(batch_no) AS first_batch,
       (dense_rank() OVER (ORDER BY min(batch_no)))::INT AS schema_version,
       count(*) FILTER (json_type != 'NULL') AS filled_count
FROM {{landed_members}} GROUP BY field_name
