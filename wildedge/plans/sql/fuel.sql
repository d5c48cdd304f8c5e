-- Fuel observations of edition s2005 under the default parameter set.
SELECT id_polygon, category, rel_area, ha FROM (
SELECT o.edition, o.id_polygon, o.id_coberturas AS category, o.superf_por AS rel_area, o.superf_ha AS ha
  FROM cover_values o JOIN wui_config c ON c.config_name = 'default'
  WHERE o.edition = 's2005' AND list_contains(c.fuel_cover_ids, o.id_coberturas)
) f
