-- Plant and construction type labels as snake-case tokens.
SELECT record_id,
       regexp_replace(regexp_replace(trim(lower(plant_type)), '[^\p{L}\p{N}_\s]', '', 'g'), '\s+', '_', 'g') AS plant_type,
       regexp_replace(regexp_replace(trim(lower(construction_type)), '[^\p{L}\p{N}_\s]', '', 'g'), '\s+', '_', 'g')
         AS construction_type
FROM ferc_steam_plants
