SELECT DISTINCT arrival_id, identifier, stamp_time AS valid_from, id, name, species.name AS species_name,
       height, weight, sprites.front_default AS picture
FROM {{sightings}}
