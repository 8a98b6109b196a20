SELECT artist, track_name, count(DISTINCT url) AS n_urls, count(*) AS n_rows
FROM chart_rows WHERE region <> 'global' AND artist IS NOT NULL AND track_name IS NOT NULL
GROUP BY artist, track_name HAVING count(DISTINCT url) >= 2
