WITH RECURSIVE texts AS (SELECT DISTINCT run_at, body FROM detail_responses JOIN crawl_runs USING (crawl_id)),
found (run_at, path, value, kinds) AS (
    SELECT run_at, '', document, ['OBJECT'] FROM {{parsed}} WHERE document IS NOT NULL
    UNION ALL
    SELECT run_at, inner_path, inner_value,
           list(DISTINCT inner_kind) FILTER (inner_kind != 'NULL') OVER (PARTITION BY run_at, inner_path)
    FROM (
        SELECT DISTINCT run_at, outer_value.path || if(kinds = ['ARRAY'], '[]', '.' || part.key) AS inner_path,
               part.value AS inner_value, part.type AS inner_kind
        FROM (SELECT * FROM found WHERE kinds = [json_type(value)] AND kinds[1] IN ('OBJECT', 'ARRAY')) outer_value,
             json_each(if(kinds = ['ARRAY'] AND json_array_length(outer_value.value) = 0,
                          '[null]'::JSON, outer_value.value)) part
    )
)
SELECT DISTINCT run_at, path[2:] AS field_path,
       CASE WHEN kinds <@ ['BIGINT', 'UBIGINT'] THEN 'bigint'
            WHEN kinds <@ ['BIGINT', 'UBIGINT', 'DOUBLE'] THEN 'double'
            WHEN kinds = ['BOOLEAN'] THEN 'boolean' ELSE 'string' END AS data_type
FROM found
WHERE kinds IS NULL OR kinds NOT IN (['OBJECT'], ['ARRAY'])
