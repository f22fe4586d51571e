-- Generator-level crosswalk rows of units that report emissions.
SELECT DISTINCT plant_id_epa, emissions_unit_id_epa, plant_id_eia, generator_id
FROM emission_unit_links l
WHERE plant_id_eia IS NOT NULL AND generator_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM unit_emissions_hourly e WHERE e.plant_id_epa = l.plant_id_epa
              AND e.emissions_unit_id_epa = l.emissions_unit_id_epa)
