WITH r AS (SELECT region, count(*) AS n_rows FROM chart_rows WHERE region <> 'global' GROUP BY region)
SELECT r.region, c.name, m.lat, m.lon, r.n_rows
FROM r LEFT JOIN countries c ON upper(r.region) = c.code LEFT JOIN markets m ON r.region = m.region
