WITH erased AS (SELECT DISTINCT sha256(id::VARCHAR) AS identifier, true AS is_erased FROM erasure_requests)
SELECT 'history' AS table_name, identifier, valid_from, id, name,
       NULL::BIGINT AS identity_id, NULL::BIGINT AS fact_count
FROM {{identity_versions}} ANTI JOIN erased USING (identifier)
UNION ALL
SELECT 'dimension', identifier, valid_from, if(is_erased, 0, id), if(is_erased, 'Creaturename', name), identity_id,
       (SELECT count(*) FROM fact_creature f WHERE f.identity_id = m.identity_id)
FROM dim_identity m LEFT JOIN erased USING (identifier)
