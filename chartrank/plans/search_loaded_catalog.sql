WITH cat AS (SELECT regexp_extract(file, 'catalog/([^/]+)/', 1) AS ref_country, file, line_no,
         parts[1] AS artist, parts[2] AS song, TRY_CAST(parts[3] AS DOUBLE) AS ranking
  FROM (SELECT file, line_no, string_split(line, chr(9)) AS parts
        FROM (SELECT file, line_no, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
              FROM catalog_lines) WHERE line <> '')
  WHERE len(parts) >= 3 AND regexp_matches(parts[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
docs AS (SELECT ref_country, artist, song, max(ranking) AS ranking FROM cat GROUP BY ALL),
f AS (SELECT ref_country, artist, song, 'artist' AS field, CAST(artist AS VARCHAR) AS text FROM docs UNION ALL SELECT ref_country, artist, song, 'song' AS field, CAST(song AS VARCHAR) AS text FROM docs),
fl AS (SELECT ref_country, artist, song, field, t, len(t) AS dl
       FROM (SELECT ref_country, artist, song, field, regexp_extract_all(lower(translate(text, 'İΣ', 'iσ')), '[\p{L}\p{M}\p{N}_]+(?:[''’.][\p{L}\p{M}\p{N}_]+)*') AS t FROM f)
       WHERE len(t) > 0),
post AS (SELECT ref_country, artist, song, field, dl, term, count(*) AS tf
         FROM (SELECT ref_country, artist, song, field, dl, unnest(t) AS term FROM fl) GROUP BY ALL),
dfs AS (SELECT ref_country, field, term, count(*) AS df FROM post GROUP BY ALL),
stats AS (SELECT ref_country, field, count(*) AS n, avg(dl) AS avgdl FROM fl GROUP BY ALL),
log AS (SELECT DISTINCT query_id, ref_country, query FROM search_log
        WHERE ref_country IN (SELECT ref_country FROM docs)),
qt AS (SELECT query_id, ref_country, term, count(*) AS n_q
       FROM (SELECT query_id, ref_country,
                    unnest(regexp_extract_all(lower(translate(query, 'İΣ', 'iσ')), '[\p{L}\p{M}\p{N}_]+(?:[''’.][\p{L}\p{M}\p{N}_]+)*')) AS term FROM log)
       GROUP BY ALL),
parts AS (
  SELECT q.query_id, p.ref_country, p.artist, p.song, p.field, p.term, q.n_q, p.tf, p.dl, d.df, s.avgdl,
         ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) AS idf
  FROM qt q JOIN post p ON q.term = p.term AND q.ref_country = p.ref_country
  JOIN dfs d ON p.field = d.field AND p.term = d.term AND p.ref_country = d.ref_country
  JOIN stats s ON p.field = s.field AND p.ref_country = s.ref_country),
scored AS (SELECT *, idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS ts FROM parts),
rel AS (SELECT query_id, ref_country, artist, song, max(fs) AS score
        FROM (SELECT query_id, ref_country, artist, song, field, sum(n_q * ts) AS fs FROM scored GROUP BY ALL)
        GROUP BY ALL),
hits AS (SELECT r.query_id, r.artist, r.song, r.score * d.ranking AS score
         FROM rel r JOIN docs d ON r.ref_country = d.ref_country AND r.artist = d.artist AND r.song = d.song)
SELECT query_id, rank, artist, song, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, artist, song) AS INTEGER) AS rank
  FROM hits) WHERE rank <= 20
