WITH checked AS (
    SELECT f.identifier, f.valid_from, [
        CASE WHEN type_id NOT IN (SELECT type_id FROM dim_type) THEN 'no_type' END,
        CASE WHEN picture_id NOT IN (SELECT picture_id FROM dim_picture) THEN 'no_picture' END,
        CASE WHEN m.identifier IS NULL THEN 'no_identity'
             WHEN m.identifier = f.identifier AND m.valid_from <= f.valid_from AND f.valid_from < m.valid_to THEN NULL
             ELSE 'wrong_identity' END,
        CASE WHEN f.is_current AND f.valid_from < max(f.valid_from) FILTER (f.is_current)
                                                  OVER (PARTITION BY f.identifier) THEN 'extra_current' END,
        CASE WHEN f.valid_to > lead(f.valid_from)
                               OVER (PARTITION BY f.identifier ORDER BY f.valid_from) THEN 'overlap' END,
        CASE WHEN f.valid_to IS NULL OR f.valid_to <= f.valid_from THEN 'bad_bounds' END
    ] AS findings
    FROM fact_creature f LEFT JOIN dim_identity m USING (identity_id)
)
SELECT identifier, valid_from, unnest(list_distinct(findings)) AS finding FROM checked
