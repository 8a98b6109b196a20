SELECT count(*) AS n_rows, count(DISTINCT region) AS n_regions, count(DISTINCT artist) AS n_artists,
       count(DISTINCT CASE WHEN artist IS NOT NULL AND track_name IS NOT NULL THEN artist || chr(1) || track_name END)
         AS n_songs,
       min(date) AS first_date, max(date) AS last_date, sum(streams) AS total_streams
FROM chart_rows WHERE region <> 'global'
