-- Canonical ASCII steam-plant names: compatibility spaces to spaces, accents dropped, other non-ASCII
-- removed, lower case, single spaces.
SELECT record_id, trim(regexp_replace(regexp_replace(lower(regexp_replace(strip_accents(regexp_replace(coalesce(plant_name_ferc1, ''), '\p{Zs}', ' ', 'g')), '[^\x00-\x7F]', '', 'g')), '[$?={}\x00\x02]', '', 'g'), '\s+', ' ', 'g')) AS plant_name_norm FROM ferc_steam_plants
