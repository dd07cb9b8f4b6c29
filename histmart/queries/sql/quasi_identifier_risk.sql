SELECT identifier, count(*) OVER (PARTITION BY type1, type2, height, weight) AS exact_peers,
       count(*) OVER (PARTITION BY type1, floor(height / 10), floor(weight / 500)) AS coarse_peers,
       coarse_peers < 5 AS is_exposed
FROM {{newest_attributes}}
