-- Adds games, types, picture and body mass index to the rows of `nested`.
SELECT *,
       [entry.version.name FOR entry IN game_indices] AS games,
       coalesce(list_has_any(games, ['red', 'blue', 'leafgreen', 'white']), false) AS is_wanted,
       types[1].type.name AS type1,
       types[2].type.name AS type2,
       sprites.front_default AS picture,
       (weight / 10) / nullif((height / 10) * (height / 10), 0) AS bmi,
       try_cast(bmi::VARCHAR AS DECIMAL(10, 5)) AS fact_bmi
FROM nested
