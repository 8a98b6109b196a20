WITH docs AS (SELECT DISTINCT artist, track_name AS song FROM chart_rows
          WHERE region <> 'global' AND artist IS NOT NULL AND track_name IS NOT NULL),
f AS (SELECT artist, song, 'artist' AS field, CAST(artist AS VARCHAR) AS text FROM docs UNION ALL SELECT artist, song, 'song' AS field, CAST(song AS VARCHAR) AS text FROM docs),
fl AS (SELECT artist, song, field, t, len(t) AS dl
       FROM (SELECT artist, song, field, regexp_extract_all(lower(translate(text, 'İΣ', 'iσ')), '[\p{L}\p{M}\p{N}_]+(?:[''’.][\p{L}\p{M}\p{N}_]+)*') AS t FROM f)
       WHERE len(t) > 0),
post AS (SELECT artist, song, field, dl, term, count(*) AS tf
         FROM (SELECT artist, song, field, dl, unnest(t) AS term FROM fl) GROUP BY ALL),
dfs AS (SELECT field, term, count(*) AS df FROM post GROUP BY ALL),
stats AS (SELECT field, count(*) AS n, avg(dl) AS avgdl FROM fl GROUP BY ALL),
qt AS (SELECT 1 AS query_id, term, count(*) AS n_q
      FROM (SELECT unnest(regexp_extract_all(lower(translate('hara', 'İΣ', 'iσ')), '[\p{L}\p{M}\p{N}_]+(?:[''’.][\p{L}\p{M}\p{N}_]+)*')) AS term) GROUP BY ALL),
parts AS (
  SELECT q.query_id, p.artist, p.song, p.field, p.term, q.n_q, p.tf, p.dl, d.df, s.avgdl,
         ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) AS idf
  FROM qt q JOIN post p ON q.term = p.term
  JOIN dfs d ON p.field = d.field AND p.term = d.term
  JOIN stats s ON p.field = s.field),
scored AS (SELECT *, idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS ts FROM parts),
rel AS (SELECT query_id, artist, song, max(fs) AS score
        FROM (SELECT query_id, artist, song, field, sum(n_q * ts) AS fs FROM scored GROUP BY ALL)
        GROUP BY ALL),
chart AS (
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
hits AS (SELECT c.ref_country, r.artist, r.song, r.score * c.ranking AS score
         FROM rel r JOIN cat c ON r.artist = c.artist AND r.song = c.song WHERE c.ranking IS NOT NULL)
SELECT ref_country, rank, artist, song, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ref_country ORDER BY score DESC, artist, song) AS INTEGER) AS rank
  FROM hits) WHERE rank <= 20
