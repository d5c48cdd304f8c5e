-- Polygons with fuel or housing rows and no outline row in the edition.
WITH fuel AS (SELECT o.edition, o.id_polygon, o.id_coberturas AS category, o.superf_por AS rel_area, o.superf_ha AS ha
  FROM cover_values o JOIN wui_config c ON c.config_name = 'default'
  WHERE o.edition = 's2005' AND list_contains(c.fuel_cover_ids, o.id_coberturas)),
res AS (SELECT o.edition, o.id_polygon, TRY_CAST(trim(o.atributos, ' ') AS SMALLINT) AS category,
         o.superf_por AS rel_area, o.superf_ha AS ha
  FROM cover_values o JOIN wui_config c ON c.config_name = 'default'
  WHERE o.edition = 's2005'
    AND regexp_full_match(trim(o.atributos, ' '), '[0-9]{2}|[+-][0-9]')
    AND list_contains(c.residential_attr_ids, TRY_CAST(trim(o.atributos, ' ') AS SMALLINT))),
f AS (SELECT id_polygon, count(*) AS n FROM fuel GROUP BY 1),
r AS (SELECT id_polygon, count(*) AS n FROM res GROUP BY 1),
b AS (SELECT coalesce(f.id_polygon, r.id_polygon) AS id_polygon,
             CAST(coalesce(f.n, 0) AS BIGINT) AS n_fuel_rows, CAST(coalesce(r.n, 0) AS BIGINT) AS n_residential_rows
      FROM f FULL JOIN r ON f.id_polygon = r.id_polygon)
SELECT * FROM b WHERE id_polygon NOT IN (SELECT id_polygon FROM polygon_geoms WHERE edition = 's2005')
