-- The facts that the sightings in `seen` lead to.
SELECT a.identifier, a.valid_from, strftime(a.valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to, a.is_current,
       i.id, i.capitalised AS name, a.type1, a.type2, a.picture,
       try_cast(a.height AS INT) AS height, try_cast(a.weight AS INT) AS weight,
       try_cast(a.sort_order AS INT) AS sort_order,
       try_cast(a.base_experience AS INT) AS base_experience, a.fact_bmi AS bmi
FROM {{history_of_attributes}} a
JOIN {{history_of_identities}} i
  ON i.identifier = a.identifier AND i.valid_from <= a.valid_from AND a.valid_from < i.valid_to
WHERE a.is_wanted AND a.type1 IS NOT NULL AND a.picture IS NOT NULL AND i.name IS NOT NULL
