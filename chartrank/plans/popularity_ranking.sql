WITH chart AS (
  SELECT CASE WHEN artist IS NULL OR track_name IS NULL THEN NULL ELSE artist END AS artist,
         CASE WHEN artist IS NULL OR track_name IS NULL THEN NULL ELSE track_name END AS track_name,
         position, streams, region, date
  FROM chart_rows WHERE region <> 'global'),
songs AS (SELECT artist, track_name, avg(position) AS mp, avg(streams) AS ms FROM chart GROUP BY ALL),
tot AS (SELECT sum(mp) AS tp, sum(ms) AS ts FROM songs),
sig AS (SELECT s.artist, s.track_name, (200 - s.mp) / tot.tp AS p, s.ms / tot.ts AS s FROM songs s CROSS JOIN tot)
SELECT artist, track_name AS song, 3e-1 * p + 7e-1 * s AS ranking FROM sig WHERE artist IS NOT NULL
