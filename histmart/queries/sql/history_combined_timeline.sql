SELECT identifier, a.valid_from AS attribute_from, i.valid_from AS identity_from,
       greatest(a.valid_from, i.valid_from) AS valid_from,
       strftime(least(a.valid_to, i.valid_to), '%Y-%m-%d %H:%M:%S.%f') AS valid_to, name, height, weight
FROM {{attribute_versions}} a JOIN {{identity_versions}} i USING (identifier)
WHERE a.valid_from < a.valid_to AND i.valid_from < i.valid_to
  AND a.valid_from < i.valid_to AND i.valid_from < a.valid_to
