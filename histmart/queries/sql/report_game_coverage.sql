WITH creatures AS {{newest_attributes}},
listings AS (SELECT games, unnest(list_distinct(games)) AS game FROM creatures)
SELECT game, game IN ('red', 'blue', 'leafgreen', 'white') AS is_wanted, count(*) AS creature_count,
       count(*) FILTER (
           len([1 FOR other IN games IF other != game AND other IN ('red', 'blue', 'leafgreen', 'white')]) = 0
       ) AS swing_count,
       count(*) / (SELECT count(*) FROM creatures) AS creature_share
FROM listings GROUP BY game
