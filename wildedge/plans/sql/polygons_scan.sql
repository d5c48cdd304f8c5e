-- Outline rows of edition s2005 as stored.
SELECT id_polygon, geom FROM polygon_geoms WHERE edition = 's2005'
