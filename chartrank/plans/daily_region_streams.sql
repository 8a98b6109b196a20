SELECT region, date, sum(streams) AS total_streams, count(*) AS n_rows,
       count(DISTINCT CASE WHEN artist IS NOT NULL AND track_name IS NOT NULL THEN artist || chr(1) || track_name END)
         AS n_songs
FROM chart_rows WHERE region <> 'global' GROUP BY region, date
