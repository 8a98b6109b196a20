SELECT region, date, count(*) AS n_rows,
       count(*) - count(DISTINCT (position, track_name, artist, streams, url, date, region, loaded_at)) AS n_repeated,
       count(*) FILTER (WHERE artist IS NULL OR track_name IS NULL) AS n_null_identity,
       count(*) FILTER (WHERE streams IS NULL) AS n_null_streams,
       count(*) FILTER (WHERE position IS NULL OR position <> floor(position) OR position < 1 OR position > 200)
         AS n_bad_position,
       count(position) - count(DISTINCT position) AS n_dup_position,
       count(*) FILTER (WHERE loaded_at >= CAST(date + INTERVAL 3 DAY AS TIMESTAMP) AT TIME ZONE 'UTC') AS n_late,
       region = 'global' OR region IN (SELECT region FROM markets) AS known_region
FROM chart_rows GROUP BY region, date
