SELECT region, date, position, track_name, artist, streams, url, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY region, date, position
                               ORDER BY loaded_at DESC, streams DESC NULLS LAST, artist ASC NULLS FIRST,
                                        track_name ASC NULLS FIRST, url ASC NULLS FIRST) AS n
  FROM chart_rows WHERE position IS NOT NULL) WHERE n = 1
