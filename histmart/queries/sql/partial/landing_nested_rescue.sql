WITH lines AS {{landed_lines}},
expected AS (
    FROM {{declared_kinds}} WHERE place NOT IN ('/sprites/back_default', '/abilities/*/is_hidden')
    UNION ALL VALUES ('object', '/calls'), ('string', '/calls/latest'), ('string', '/calls/seconds'),
                     ('array', '/tags'), ('object', '/tags/*'), ('string', '/tags/*/name')
), strays AS MATERIALIZED (
    SELECT * FROM {{landed_values}} LEFT JOIN expected USING (place) WHERE json_kind != coalesce(kind, '')
)
SELECT line_id, pointer AS field_path, if(kind IS NULL, 'undeclared', 'misfit') AS reason, json_kind,
       CASE WHEN json_kind NOT IN ('array', 'object') THEN value ->> '$' END AS scalar_text
FROM strays s
WHERE parent != '' AND NOT EXISTS (FROM strays WHERE line_id = s.line_id AND starts_with(s.pointer, pointer || '/'))
