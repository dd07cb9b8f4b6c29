SELECT *, type_id IS NOT NULL AND picture_id IS NOT NULL AND identity_id IS NOT NULL AS is_resolved
FROM (
    SELECT identifier, valid_from,
           (SELECT min(type_id) FROM dim_type t
            WHERE t.type1 = v.type1 AND t.type2 IS NOT DISTINCT FROM v.type2) AS type_id,
           (SELECT min(picture_id) FROM dim_picture p WHERE p.picture = v.picture) AS picture_id,
           (SELECT arg_max(identity_id, m.valid_from) FROM dim_identity m
            WHERE m.identifier = v.identifier
              AND m.valid_from <= v.valid_from AND v.valid_from < m.valid_to) AS identity_id
    FROM {{attribute_versions}} v WHERE is_wanted
)
