WITH after AS (SELECT country1, country2, fetched_at,
         CASE WHEN strpos(html, '<span id="straightDist">') > 0
              THEN substr(html, strpos(html, '<span id="straightDist">') + 24) END AS a FROM distance_pages),
rest AS (SELECT *, CASE WHEN strpos(a, 'Kilometers: <b>') > 0
                        THEN regexp_extract(a, '(?s)^.*Kilometers: <b>(.*)$', 1) END AS r FROM after),
figs AS (SELECT *, CASE WHEN strpos(r, ' km.</b>') > 0 THEN regexp_extract(r, '(?s)^(.*) km\.</b>', 1) END AS fig
         FROM rest),
pages AS (SELECT country1, country2, fetched_at, CASE WHEN regexp_matches(fig, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(fig AS DOUBLE) END AS km FROM figs)
SELECT country1, country2, arg_max(km, fetched_at) FILTER (WHERE km IS NOT NULL) AS distance,
       count(*) FILTER (WHERE km IS NULL) AS failed_fetches
FROM pages GROUP BY country1, country2
