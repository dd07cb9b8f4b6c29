WITH versions AS {{attribute_versions}},
last_passing AS (
    SELECT identifier, valid_from AS last_passing_from, games FROM versions WHERE is_wanted
    QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY valid_from DESC) = 1
)
SELECT identifier, last_passing_from, min(valid_from) AS dropped_at,
       array_to_string(
           [game FOR game IN ['blue', 'leafgreen', 'red', 'white'] IF list_contains(p.games, game)], ','
       ) AS lost_games
FROM last_passing p JOIN versions USING (identifier) WHERE valid_from > last_passing_from
GROUP BY identifier, last_passing_from, p.games
