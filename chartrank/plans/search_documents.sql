WITH docs AS (SELECT doc_id, text, source FROM documents),
f AS (SELECT doc_id, 'text' AS field, CAST(text AS VARCHAR) AS text FROM docs UNION ALL SELECT doc_id, 'source' AS field, CAST(source AS VARCHAR) AS text FROM docs),
fl AS (SELECT doc_id, field, t, len(t) AS dl
       FROM (SELECT doc_id, field, regexp_extract_all(lower(translate(text, 'İΣ', 'iσ')), '[\p{L}\p{M}\p{N}_]+(?:[''’.][\p{L}\p{M}\p{N}_]+)*') AS t FROM f)
       WHERE len(t) > 0),
post AS (SELECT doc_id, field, dl, term, count(*) AS tf
         FROM (SELECT doc_id, field, dl, unnest(t) AS term FROM fl) GROUP BY ALL),
dfs AS (SELECT field, term, count(*) AS df FROM post GROUP BY ALL),
stats AS (SELECT field, count(*) AS n, avg(dl) AS avgdl FROM fl GROUP BY ALL),
qt AS (SELECT 1 AS query_id, term, count(*) AS n_q
      FROM (SELECT unnest(regexp_extract_all(lower(translate('license', 'İΣ', 'iσ')), '[\p{L}\p{M}\p{N}_]+(?:[''’.][\p{L}\p{M}\p{N}_]+)*')) AS term) GROUP BY ALL),
parts AS (
  SELECT q.query_id, p.doc_id, p.field, p.term, q.n_q, p.tf, p.dl, d.df, s.avgdl,
         ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) AS idf
  FROM qt q JOIN post p ON q.term = p.term
  JOIN dfs d ON p.field = d.field AND p.term = d.term
  JOIN stats s ON p.field = s.field),
scored AS (SELECT *, idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS ts FROM parts),
rel AS (SELECT query_id, doc_id, max(fs) AS score
        FROM (SELECT query_id, doc_id, field, sum(n_q * ts) AS fs FROM scored GROUP BY ALL)
        GROUP BY ALL),
rk AS (SELECT doc_id, n_chars / (SELECT sum(n_chars) FROM documents) AS ranking FROM documents
       WHERE n_chars IS NOT NULL),
hits AS (SELECT r.doc_id, r.score * k.ranking AS score FROM rel r JOIN rk k ON r.doc_id = k.doc_id)
SELECT rank, doc_id, score FROM (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, doc_id) AS INTEGER) AS rank, * FROM hits) WHERE rank <= 20
