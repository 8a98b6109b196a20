WITH places AS (
  SELECT region, date, artist, track_name, min(position) AS position FROM chart_rows
  WHERE region <> 'global' AND artist IS NOT NULL AND track_name IS NOT NULL AND position IS NOT NULL
  GROUP BY ALL),
days AS (SELECT region, date, lag(date) OVER (PARTITION BY region ORDER BY date) AS previous_date
         FROM (SELECT DISTINCT region, date FROM places)),
moves AS (
  SELECT a.region, a.date, d.previous_date, a.artist, a.track_name, a.position, b.position AS previous_position,
         b.position - a.position AS gain
  FROM places a JOIN days d ON a.region = d.region AND a.date = d.date
  JOIN places b ON b.region = a.region AND b.date = d.previous_date AND b.artist = a.artist
   AND b.track_name = a.track_name)
SELECT region, date, previous_date, rank, artist, track_name, position, previous_position, gain FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region, date ORDER BY gain DESC, position, artist, track_name)
         AS INTEGER) AS rank FROM moves) WHERE rank <= 10
