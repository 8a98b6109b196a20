WITH docs AS (SELECT DISTINCT artist, track_name AS song FROM chart_rows
          WHERE region <> 'global' AND artist IS NOT NULL AND track_name IS NOT NULL),
f AS (SELECT artist, song, 'artist' AS field, artist AS text FROM docs
      UNION ALL SELECT artist, song, 'song' AS field, song AS text FROM docs),
fl AS (SELECT artist, song, field, t, len(t) AS dl
       FROM (SELECT artist, song, field, regexp_extract_all(lower(translate(text, 'İΣ', 'iσ')), '[\p{L}\p{M}\p{N}_]+(?:[''’.][\p{L}\p{M}\p{N}_]+)*') AS t FROM f)
       WHERE len(t) > 0),
post AS (SELECT artist, song, field, dl, term, count(*) AS tf
         FROM (SELECT artist, song, field, dl, unnest(t) AS term FROM fl) GROUP BY ALL),
dfs AS (SELECT field, term, count(*) AS df FROM post GROUP BY ALL),
stats AS (SELECT field, count(*) AS n, avg(dl) AS avgdl FROM fl GROUP BY ALL),
q AS (SELECT term, count(*) AS n_q
      FROM (SELECT unnest(regexp_extract_all(lower(translate('hara', 'İΣ', 'iσ')), '[\p{L}\p{M}\p{N}_]+(?:[''’.][\p{L}\p{M}\p{N}_]+)*')) AS term) GROUP BY ALL),
parts AS (
  SELECT p.artist, p.song, p.field,
         q.n_q * ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * 2.2 / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / s.avgdl)) AS c
  FROM post p JOIN q ON p.term = q.term JOIN dfs d ON p.field = d.field AND p.term = d.term
  JOIN stats s ON p.field = s.field),
scores AS (SELECT artist, song, max(fs) AS score FROM (SELECT artist, song, field, sum(c) AS fs FROM parts GROUP BY ALL)
           GROUP BY ALL)
SELECT artist, song, score FROM scores
