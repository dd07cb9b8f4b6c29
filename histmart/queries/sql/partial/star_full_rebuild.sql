SELECT a.identifier, a.valid_from, a.is_current, fact_bmi AS bmi, type1, type2, picture, i.valid_from AS identity_from
FROM {{attribute_versions}} a
JOIN {{identity_versions}} i
  ON i.identifier = a.identifier AND i.valid_from <= a.valid_from AND a.valid_from < i.valid_to
WHERE is_wanted AND type1 IS NOT NULL AND picture IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.identifier, a.valid_from ORDER BY i.valid_from DESC) = 1
