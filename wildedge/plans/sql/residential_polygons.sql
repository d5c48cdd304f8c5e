-- Polygons with any housing row and an outline row, with housing totals and outline bytes.
WITH res AS (SELECT o.edition, o.id_polygon, TRY_CAST(trim(o.atributos, ' ') AS SMALLINT) AS category,
         o.superf_por AS rel_area, o.superf_ha AS ha
  FROM cover_values o JOIN wui_config c ON c.config_name = 'default'
  WHERE o.edition = 's2005'
    AND regexp_full_match(trim(o.atributos, ' '), '[0-9]{2}|[+-][0-9]')
    AND list_contains(c.residential_attr_ids, TRY_CAST(trim(o.atributos, ' ') AS SMALLINT)))
SELECT p.id_polygon, p.geom, sum(r.rel_area) AS accum_pop_rel_area, sum(r.ha) AS accum_pop_ha
FROM res r JOIN polygon_geoms p ON p.id_polygon = r.id_polygon AND p.edition = 's2005'
GROUP BY p.id_polygon, p.geom
