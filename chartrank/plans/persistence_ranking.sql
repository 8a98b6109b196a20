WITH chart AS (
  SELECT CASE WHEN artist IS NULL OR track_name IS NULL THEN NULL ELSE artist END AS artist,
         CASE WHEN artist IS NULL OR track_name IS NULL THEN NULL ELSE track_name END AS track_name,
         position, streams, region, date
  FROM chart_rows WHERE region <> 'global'),
span AS (SELECT date_diff('day', min(date), max(date)) + 1 AS span FROM chart)
SELECT artist, track_name, coalesce(sum(200 - position), 0) / any_value(span.span) AS ranking
FROM chart CROSS JOIN span GROUP BY artist, track_name
