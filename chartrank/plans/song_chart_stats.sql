WITH chart AS (
  SELECT CASE WHEN artist IS NULL OR track_name IS NULL THEN NULL ELSE artist END AS artist,
         CASE WHEN artist IS NULL OR track_name IS NULL THEN NULL ELSE track_name END AS track_name,
         position, streams, region, date
  FROM chart_rows WHERE region <> 'global')
SELECT artist, track_name, count(*) AS n_rows, avg(position) AS mean_position, avg(streams) AS mean_streams,
       count(DISTINCT region) AS n_regions, count(DISTINCT date) AS n_days, min(date) AS first_date,
       max(date) AS last_date
FROM chart GROUP BY artist, track_name
