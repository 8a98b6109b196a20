SELECT DISTINCT artist, track_name AS song FROM chart_rows WHERE region <> 'global'
