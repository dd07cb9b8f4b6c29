-- Holds for landed lines that bring no key inside a declared field but sprites.back_default.
WITH lines AS MATERIALIZED {{landed_lines}},
found AS MATERIALIZED (SELECT v.*, batch_no FROM {{landed_values}} v JOIN lines USING (line_id)),
first_schema AS (FROM {{declared_kinds}} WHERE place != '/sprites/back_default'),
added AS (
    SELECT place, batch_no, list_sort(list(DISTINCT json_kind) FILTER (json_kind IS NOT NULL)) AS kinds,
           CASE WHEN len(kinds) = 1 THEN kinds[1] WHEN kinds = ['integer', 'number'] THEN 'number' ELSE 'string' END AS kind
    FROM found ANTI JOIN first_schema USING (place) GROUP BY place, batch_no
    QUALIFY batch_no = min(batch_no) OVER (PARTITION BY place)
), members AS (
    SELECT line_id, place[2:] AS field, is_added, json_kind = kind OR (json_kind, kind) = ('integer', 'number') AS fits
    FROM found
    JOIN (SELECT place, kind, true AS is_added FROM added UNION ALL SELECT place, kind, false FROM first_schema) USING (place)
    WHERE parent = '' AND json_kind IS NOT NULL
), seen AS MATERIALIZED {{landed_sightings}}
SELECT a.identifier, a.valid_from,
       (SELECT count(DISTINCT batch_no) FROM added WHERE batch_no <= a.batch_no)::INT AS schema_version,
       coalesce((SELECT string_agg(field, ',' ORDER BY field) FROM members
                 WHERE line_id = a.line_id AND is_added AND fits), '') AS added_fields,
       coalesce((SELECT string_agg(field, ',' ORDER BY field) FROM members
                 WHERE line_id = a.line_id AND NOT fits), '') AS misfit_fields,
       a.sprites.back_default AS back_picture, f.name, f.bmi
FROM {{history_of_attributes}} a LEFT JOIN {{facts_of_sightings}} f USING (identifier, valid_from)
