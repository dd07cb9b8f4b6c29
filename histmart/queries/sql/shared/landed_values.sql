-- Every value, at any depth, of the documents in `lines`, with its pointer, its place and its JSON kind.
WITH RECURSIVE found (line_id, pointer, parent, place, value) AS (
    SELECT line_id, '', '', '', document FROM lines WHERE document IS NOT NULL
    UNION ALL
    SELECT line_id, pointer || '/' || part.key, place,
           place || '/' || if(json_type(outer_value.value) = 'ARRAY', '*', part.key), part.value
    FROM (FROM found WHERE json_type(value) IN ('OBJECT', 'ARRAY')) outer_value, json_each(outer_value.value) part
)
SELECT *, CASE json_type(value) WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
                                WHEN 'VARCHAR' THEN 'string' ELSE nullif(lower(json_type(value)), 'null') END AS json_kind
FROM found WHERE pointer != ''
