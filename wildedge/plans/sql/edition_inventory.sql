-- Deliveries per edition.
WITH pc AS (SELECT edition, id_polygon, count(*) AS n FROM polygon_geoms GROUP BY 1, 2),
oc AS (SELECT edition, id_polygon, count(*) AS n FROM cover_values GROUP BY 1, 2),
eds AS (SELECT edition FROM pc UNION SELECT edition FROM oc)
SELECT e.edition,
  CAST(coalesce((SELECT sum(n) FROM pc WHERE pc.edition = e.edition), 0) AS BIGINT) AS n_outline_rows,
  CAST(coalesce((SELECT sum(n) FROM oc WHERE oc.edition = e.edition), 0) AS BIGINT) AS n_observation_rows,
  CAST((SELECT count(*) FROM pc WHERE pc.edition = e.edition) AS BIGINT) AS n_outlined,
  CAST((SELECT count(*) FROM oc WHERE oc.edition = e.edition) AS BIGINT) AS n_observed,
  CAST((SELECT count(*) FROM oc WHERE oc.edition = e.edition AND NOT EXISTS
        (SELECT 1 FROM pc WHERE pc.edition = oc.edition AND pc.id_polygon = oc.id_polygon)) AS BIGINT) AS n_missing_outlines,
  CAST((SELECT count(*) FROM pc WHERE pc.edition = e.edition AND pc.n >= 2) AS BIGINT) AS n_repeated_ids
FROM eds e
