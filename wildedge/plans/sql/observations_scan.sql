-- Observations of edition s2005 as stored.
SELECT id_polygon, id_coberturas, atributos, superf_por, superf_ha FROM cover_values WHERE edition = 's2005'
