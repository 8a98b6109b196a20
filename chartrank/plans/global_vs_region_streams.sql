WITH c AS (SELECT * FROM chart_rows WHERE artist IS NOT NULL AND track_name IS NOT NULL),
g AS (SELECT date, artist, track_name, sum(streams) AS global_streams FROM c WHERE region = 'global' GROUP BY ALL),
o AS (SELECT date, artist, track_name, sum(streams) AS s, count(DISTINCT region) AS n FROM c
      WHERE region <> 'global' GROUP BY ALL)
SELECT g.date, g.artist, g.track_name, g.global_streams, coalesce(o.s, 0) AS region_streams,
       coalesce(o.n, 0) AS n_regions, g.global_streams - coalesce(o.s, 0) AS diff
FROM g LEFT JOIN o ON g.date = o.date AND g.artist = o.artist AND g.track_name = o.track_name
