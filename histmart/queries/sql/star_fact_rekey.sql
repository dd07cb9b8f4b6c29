SELECT f.identifier, f.valid_from, f.identity_id AS old_identity_id,
       coalesce(m.identity_id, f.identity_id) AS identity_id,
       CASE WHEN m.identity_id IS NULL THEN 'unresolved'
            WHEN m.identity_id = f.identity_id THEN 'kept' ELSE 'rekeyed' END AS outcome,
       m.name
FROM fact_creature f LEFT JOIN dim_identity m
  ON m.identifier = f.identifier AND m.valid_from <= f.valid_from AND f.valid_from < m.valid_to
QUALIFY row_number() OVER (PARTITION BY f.identifier, f.valid_from ORDER BY m.valid_from DESC) = 1
