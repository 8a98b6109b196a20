WITH p AS (SELECT region, lat, lon FROM markets WHERE lat IS NOT NULL AND lon IS NOT NULL
           AND region IN (SELECT region FROM chart_rows WHERE region <> 'global')),
d AS (SELECT a.region, b.region AS neighbour,
             2 * 6371.0088 * asin(least(1e0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
      FROM p a JOIN p b ON a.region <> b.region)
SELECT region, rank, neighbour, km FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY km, neighbour) AS INTEGER) AS rank FROM d)
WHERE rank <= 5
