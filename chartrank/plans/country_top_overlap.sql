WITH chart AS (
  SELECT CASE WHEN artist IS NULL OR track_name IS NULL THEN NULL ELSE artist END AS artist,
         CASE WHEN artist IS NULL OR track_name IS NULL THEN NULL ELSE track_name END AS track_name,
         position, streams, region, date
  FROM chart_rows WHERE region <> 'global'),
songs AS (SELECT artist, track_name, avg(position) AS mp, avg(streams) AS ms FROM chart GROUP BY ALL),
tot AS (SELECT sum(mp) AS tp, sum(ms) AS ts FROM songs),
sig AS (SELECT s.artist, s.track_name, (200 - s.mp) / tot.tp AS p, s.ms / tot.ts AS s FROM songs s CROSS JOIN tot),
refs AS (SELECT region AS ref_country, lat, lon FROM markets
         WHERE region IN (SELECT region FROM chart_rows WHERE region <> 'global') AND lat IS NOT NULL AND lon IS NOT NULL),
km AS (
  SELECT r.ref_country, m.region, 2 * 6371.0088 * asin(least(1e0, sqrt(pow(sin(radians(m.lat - r.lat) / 2), 2)
         + cos(radians(r.lat)) * cos(radians(m.lat)) * pow(sin(radians(m.lon - r.lon) / 2), 2)))) AS km
  FROM markets m, refs r WHERE m.lat IS NOT NULL AND m.lon IS NOT NULL),
near AS (SELECT k.ref_country, c.artist, c.track_name, min(k.km) AS d
         FROM chart c JOIN km k ON c.region = k.region GROUP BY ALL),
dsig AS (SELECT ref_country, artist, track_name,
                exp(-d / 2000e0) / sum(exp(-d / 2000e0)) OVER (PARTITION BY ref_country) AS dd FROM near),
cat AS (SELECT d.ref_country, g.artist, g.track_name AS song, 1e-1 * g.p + 2e-1 * g.s + 7e-1 * d.dd AS ranking
        FROM sig g JOIN dsig d ON g.artist = d.artist AND g.track_name = d.track_name),
tops AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ref_country ORDER BY ranking DESC NULLS LAST,
                                                         artist, song) AS rank FROM cat) WHERE rank <= 10),
pairs AS (SELECT a.ref_country AS market_a, b.ref_country AS market_b,
                 2 * 6371.0088 * asin(least(1e0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
          FROM refs a JOIN refs b ON a.ref_country < b.ref_country
          WHERE a.ref_country IN (SELECT region FROM chart_rows WHERE region <> 'global') AND b.ref_country IN (SELECT region FROM chart_rows WHERE region <> 'global')),
common AS (SELECT a.ref_country AS market_a, b.ref_country AS market_b, count(*) AS n
           FROM tops a JOIN tops b ON a.artist = b.artist AND a.song = b.song AND a.ref_country < b.ref_country
           GROUP BY ALL)
SELECT p.market_a, p.market_b, p.km, coalesce(c.n, 0) AS n_common
FROM pairs p LEFT JOIN common c ON p.market_a = c.market_a AND p.market_b = c.market_b
