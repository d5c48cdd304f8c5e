-- Fuel polygons whose fuel share reaches the interface threshold.
WITH fuel AS (SELECT o.edition, o.id_polygon, o.id_coberturas AS category, o.superf_por AS rel_area, o.superf_ha AS ha
  FROM cover_values o JOIN wui_config c ON c.config_name = 'default'
  WHERE o.edition = 's2005' AND list_contains(c.fuel_cover_ids, o.id_coberturas)),
fp AS (SELECT p.id_polygon, p.geom, sum(f.rel_area) AS accum_fuel_rel_area, sum(f.ha) AS accum_fuel_ha
       FROM fuel f JOIN polygon_geoms p ON p.id_polygon = f.id_polygon AND p.edition = 's2005'
       GROUP BY p.id_polygon, p.geom)
SELECT fp.* FROM fp JOIN wui_config c ON c.config_name = 'default'
WHERE fp.accum_fuel_rel_area >= c.interface_min_fuel_area
