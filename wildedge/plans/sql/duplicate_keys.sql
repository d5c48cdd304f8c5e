-- Product members with two or more outline rows in their edition.
WITH fuel AS (SELECT DISTINCT o.edition, o.id_polygon FROM cover_values o JOIN wui_config c ON c.config_name = 'default'
              WHERE list_contains(c.fuel_cover_ids, o.id_coberturas)),
res AS (SELECT DISTINCT o.edition, o.id_polygon FROM cover_values o JOIN wui_config c ON c.config_name = 'default'
        WHERE regexp_full_match(trim(o.atributos, ' '), '[0-9]{2}|[+-][0-9]')
          AND list_contains(c.residential_attr_ids, TRY_CAST(trim(o.atributos, ' ') AS SMALLINT))),
members AS (SELECT edition, id_polygon, 'fuel_polygons' AS product FROM fuel
            UNION ALL SELECT edition, id_polygon, 'residential_polygons' FROM res),
pc AS (SELECT edition, id_polygon, CAST(count(*) AS BIGINT) AS n_outlines FROM polygon_geoms GROUP BY 1, 2)
SELECT m.edition, m.id_polygon, m.product, pc.n_outlines
FROM members m JOIN pc ON pc.edition = m.edition AND pc.id_polygon = m.id_polygon
WHERE pc.n_outlines >= 2
