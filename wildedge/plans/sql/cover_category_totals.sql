-- Totals per land-cover code, marking the fuel codes.
SELECT o.id_coberturas, CAST(count(*) AS BIGINT) AS n_rows, sum(o.superf_por) AS rel_area_sum,
       sum(o.superf_ha) AS ha_sum,
       coalesce(list_contains(any_value(c.fuel_cover_ids), o.id_coberturas), false) AS is_fuel
FROM cover_values o JOIN wui_config c ON c.config_name = 'default'
WHERE o.edition = 's2005'
GROUP BY o.id_coberturas
