-- Fuel and housing totals per polygon and cover.
WITH fuel AS (SELECT o.edition, o.id_polygon, o.id_coberturas AS category, o.superf_por AS rel_area, o.superf_ha AS ha
  FROM cover_values o JOIN wui_config c ON c.config_name = 'default'
  WHERE o.edition = 's2005' AND list_contains(c.fuel_cover_ids, o.id_coberturas)),
res AS (SELECT o.edition, o.id_polygon, TRY_CAST(trim(o.atributos, ' ') AS SMALLINT) AS category,
         o.superf_por AS rel_area, o.superf_ha AS ha
  FROM cover_values o JOIN wui_config c ON c.config_name = 'default'
  WHERE o.edition = 's2005'
    AND regexp_full_match(trim(o.atributos, ' '), '[0-9]{2}|[+-][0-9]')
    AND list_contains(c.residential_attr_ids, TRY_CAST(trim(o.atributos, ' ') AS SMALLINT))),
tagged AS (SELECT id_polygon, 'fuel' AS cover, rel_area, ha FROM fuel
           UNION ALL SELECT id_polygon, 'residential', rel_area, ha FROM res)
SELECT id_polygon, cover, sum(rel_area) AS accum_rel_area, sum(ha) AS accum_ha,
       CAST(count(*) AS BIGINT) AS n_rows
FROM tagged GROUP BY id_polygon, cover
