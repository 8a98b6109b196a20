WITH chart AS (
  SELECT CASE WHEN artist IS NULL OR track_name IS NULL THEN NULL ELSE artist END AS artist,
         CASE WHEN artist IS NULL OR track_name IS NULL THEN NULL ELSE track_name END AS track_name,
         position, streams, region, date
  FROM chart_rows WHERE region <> 'global'),
ref AS (SELECT lat, lon FROM markets WHERE region = 'cl' AND lat IS NOT NULL AND lon IS NOT NULL),
km AS (
  SELECT m.region, 2 * 6371.0088 * asin(least(1e0, sqrt(pow(sin(radians(m.lat - r.lat) / 2), 2)
         + cos(radians(r.lat)) * cos(radians(m.lat)) * pow(sin(radians(m.lon - r.lon) / 2), 2)))) AS km
  FROM markets m, ref r WHERE m.lat IS NOT NULL AND m.lon IS NOT NULL),
near AS (SELECT c.artist, c.track_name, greatest(0e0, 1 - min(k.km) / 20015e0) AS e
         FROM chart c JOIN km k ON c.region = k.region GROUP BY ALL)
SELECT artist, track_name, CASE WHEN sum(e) OVER () <> 0 THEN e / sum(e) OVER () END AS ranking FROM near
