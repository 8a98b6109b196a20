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
hits AS (SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY score DESC, artist, song) AS INTEGER) AS rank, *
                        FROM rel) WHERE rank <= 10)
SELECT h.rank, h.artist, h.song, s.field, s.term, s.n_q AS n_in_query, s.tf, s.dl, s.df, s.avgdl, s.idf,
       s.ts AS term_score
FROM hits h JOIN scored s ON h.artist = s.artist AND h.song = s.song
