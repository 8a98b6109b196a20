WITH chart AS (
  SELECT CASE WHEN artist IS NULL OR track_name IS NULL THEN NULL ELSE artist END AS artist,
         CASE WHEN artist IS NULL OR track_name IS NULL THEN NULL ELSE track_name END AS track_name,
         position, streams, region, date
  FROM chart_rows WHERE region <> 'global'),
songs AS (SELECT artist, track_name, 200 - avg(position) AS pts FROM chart GROUP BY ALL)
SELECT artist, track_name, pts / sum(pts) OVER () AS ranking FROM songs
