-- Monitored units the crosswalk does not map to an EIA plant.
SELECT plant_id_epa, emissions_unit_id_epa, count(*) AS n_rows, sum(co2_mass_tons) AS co2_mass_tons
FROM unit_emissions_hourly e
WHERE NOT EXISTS (SELECT 1 FROM emission_unit_links l WHERE l.plant_id_epa = e.plant_id_epa
                  AND l.emissions_unit_id_epa = e.emissions_unit_id_epa AND l.plant_id_eia IS NOT NULL)
GROUP BY 1, 2
