WITH moments AS (SELECT unnest(['2023-01-01', '2023-04-01', '2023-07-01', '2023-10-01'])::TIMESTAMP AS as_of)
SELECT as_of, a.identifier, a.valid_from, a.height, a.weight, a.base_experience, i.id, i.name
FROM moments
JOIN {{attribute_versions}} a ON a.valid_from <= as_of AND as_of < a.valid_to
LEFT JOIN {{identity_versions}} i ON i.identifier = a.identifier AND i.valid_from <= as_of AND as_of < i.valid_to
QUALIFY row_number() OVER (PARTITION BY as_of, a.identifier ORDER BY a.valid_from DESC, i.valid_from DESC) = 1
