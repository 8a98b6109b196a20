WITH docs AS (SELECT DISTINCT artist, track_name AS song FROM chart_rows
          WHERE region <> 'global' AND artist IS NOT NULL AND track_name IS NOT NULL),
f AS (SELECT artist, song, 'artist' AS field, artist AS text FROM docs
      UNION ALL SELECT artist, song, 'song' AS field, song AS text FROM docs),
fl AS (SELECT artist, song, field, t, len(t) AS dl
       FROM (SELECT artist, song, field, regexp_extract_all(lower(translate(text, 'İΣ', 'iσ')), '[\p{L}\p{M}\p{N}_]+(?:[''’.][\p{L}\p{M}\p{N}_]+)*') AS t FROM f)
       WHERE len(t) > 0),
post AS (SELECT artist, song, field, dl, term, count(*) AS tf
         FROM (SELECT artist, song, field, dl, unnest(t) AS term FROM fl) GROUP BY ALL),
dfs AS (SELECT field, term, count(*) AS df FROM post GROUP BY ALL)
SELECT p.artist, p.song, p.field, p.term, p.tf, p.dl, d.df FROM post p JOIN dfs d ON p.field = d.field AND p.term = d.term
