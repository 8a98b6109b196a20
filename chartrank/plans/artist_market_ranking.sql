SELECT 'cl' AS ref_country, artist, sum(ranking) AS ranking, count(*) AS n_songs
FROM (WITH chart AS (
  SELECT CASE WHEN artist IS NULL OR track_name IS NULL THEN NULL ELSE artist END AS artist,
         CASE WHEN artist IS NULL OR track_name IS NULL THEN NULL ELSE track_name END AS track_name,
         position, streams, region, date
  FROM chart_rows WHERE region <> 'global'),
songs AS (SELECT artist, track_name, avg(position) AS mp, avg(streams) AS ms FROM chart GROUP BY ALL),
tot AS (SELECT sum(mp) AS tp, sum(ms) AS ts FROM songs),
sig AS (SELECT s.artist, s.track_name, (200 - s.mp) / tot.tp AS p, s.ms / tot.ts AS s FROM songs s CROSS JOIN tot),
ref AS (SELECT lat, lon FROM markets WHERE region = 'cl' AND lat IS NOT NULL AND lon IS NOT NULL),
km AS (
  SELECT m.region, 2 * 6371.0088 * asin(least(1e0, sqrt(pow(sin(radians(m.lat - r.lat) / 2), 2)
         + cos(radians(r.lat)) * cos(radians(m.lat)) * pow(sin(radians(m.lon - r.lon) / 2), 2)))) AS km
  FROM markets m, ref r WHERE m.lat IS NOT NULL AND m.lon IS NOT NULL),
near AS (SELECT c.artist, c.track_name, min(k.km) AS d FROM chart c JOIN km k ON c.region = k.region GROUP BY ALL),
dsig AS (SELECT artist, track_name, exp(-d / 2000e0) / sum(exp(-d / 2000e0)) OVER () AS dd FROM near)
SELECT g.artist, g.track_name AS song, 1e-1 * g.p + 2e-1 * g.s + 7e-1 * d.dd AS ranking
FROM sig g JOIN dsig d ON g.artist = d.artist AND g.track_name = d.track_name)
GROUP BY artist
