-- Observations delivered more than once.
SELECT id_polygon, id_coberturas, atributos, superf_por, superf_ha,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT loaded_at) AS BIGINT) AS n_deliveries
FROM cover_values WHERE edition = 's2005'
GROUP BY id_polygon, id_coberturas, atributos, superf_por, superf_ha
HAVING count(*) >= 2
