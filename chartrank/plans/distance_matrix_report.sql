WITH p AS (SELECT country1, country2, CASE WHEN regexp_matches(distance, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(distance AS DOUBLE) END AS d FROM distance_pairs),
regions AS (SELECT DISTINCT region FROM chart_rows WHERE region <> 'global'),
origins AS (SELECT region AS origin FROM regions UNION SELECT country1 FROM distance_pairs),
per AS (SELECT country1 AS origin, count(*) AS n_rows, count(*) FILTER (WHERE d IS NULL) AS n_failed,
               count(*) - count(DISTINCT country2) AS n_repeated,
               bool_or(country1 = country2 AND d IS NOT NULL AND d <> 0) AS bad_self
        FROM p GROUP BY 1),
conf AS (SELECT origin, count(*) AS n_conflicts FROM (
           SELECT country1 AS origin, country2 FROM p GROUP BY 1, 2 HAVING count(DISTINCT d) >= 2) GROUP BY 1),
cov AS (SELECT country1 AS origin, count(DISTINCT country2) AS n_cov FROM p
        WHERE country2 IN (SELECT region FROM regions) GROUP BY 1)
SELECT o.origin, coalesce(per.n_rows, 0) AS n_rows, coalesce(per.n_failed, 0) AS n_failed,
       coalesce(per.n_repeated, 0) AS n_repeated, coalesce(conf.n_conflicts, 0) AS n_conflicts,
       (SELECT count(*) FROM regions) - coalesce(cov.n_cov, 0) AS n_missing, coalesce(per.bad_self, false) AS bad_self
FROM origins o LEFT JOIN per USING (origin) LEFT JOIN conf USING (origin) LEFT JOIN cov USING (origin)
