WITH attributes AS (SELECT identifier, count(*) AS versions FROM {{attribute_versions}} GROUP BY ALL),
identities AS (
    SELECT identifier, count(*) AS versions, arg_max(id, valid_from) FILTER (id != 0) AS real_id
    FROM {{identity_versions}} GROUP BY ALL
)
SELECT identifier, sha256('demo-salt:' || real_id) AS new_identifier,
       coalesce(a.versions, 0) AS attribute_versions, coalesce(i.versions, 0) AS identity_versions
FROM attributes a FULL JOIN identities i USING (identifier)
