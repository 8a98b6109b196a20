WITH c AS (SELECT * FROM chart_rows
           WHERE region <> 'global' AND artist IS NOT NULL AND track_name IS NOT NULL),
s AS (SELECT artist, track_name, min(region) AS region, count(*) AS n FROM c GROUP BY ALL
      HAVING count(DISTINCT region) = 1),
l AS (SELECT region, sum(n) AS n_local FROM s GROUP BY ALL),
r AS (SELECT region, count(*) AS n_rows FROM c GROUP BY ALL)
SELECT r.region, r.n_rows, coalesce(l.n_local, 0) AS n_local_rows, coalesce(l.n_local, 0) / r.n_rows AS local_share
FROM r LEFT JOIN l ON r.region = l.region
