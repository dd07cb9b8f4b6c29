-- The facts that the sightings in `seen` lead to, each as one value.
SELECT a.identifier, a.valid_from,
       struct_pack(valid_to := strftime(a.valid_to, '%Y-%m-%d %H:%M:%S.%f'), a.is_current, name := i.capitalised,
                   a.type1, a.picture, weight := try_cast(a.weight AS INT), identity_from := i.valid_from) AS fact
FROM {{history_of_attributes}} a
JOIN {{history_of_identities}} i
  ON i.identifier = a.identifier AND i.valid_from <= a.valid_from AND a.valid_from < i.valid_to
WHERE a.is_wanted AND a.type1 IS NOT NULL AND a.picture IS NOT NULL AND i.name IS NOT NULL
