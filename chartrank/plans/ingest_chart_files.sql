WITH l AS (SELECT file, line_no, received_at, regexp_replace(value, '\r$', '') AS line
           FROM chart_lines WHERE line_no > 0),
f AS (SELECT *, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,"][^,]*|)', 1) AS raw FROM l WHERE line <> ''),
u AS (SELECT file, line_no, received_at,
             len(raw) = 7 AND array_to_string(raw, ',') = line AS ok,
             list_transform(raw, lambda x: CASE WHEN starts_with(x, '"')
                                            THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS v
      FROM f),
p AS (SELECT file, line_no, received_at, ok,
             CASE WHEN regexp_matches(v[1], '^[0-9]+$') THEN TRY_CAST(v[1] AS INTEGER) END AS pos,
             CASE WHEN regexp_matches(v[4], '^[0-9]+$') THEN TRY_CAST(v[4] AS BIGINT) END AS streams,
             CASE WHEN regexp_matches(v[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN CAST(try_strptime(v[6], '%Y-%m-%d') AS DATE) END AS date,
             nullif(v[2], '') AS track_name, nullif(v[3], '') AS artist, nullif(v[5], '') AS url, v[7] AS region
      FROM u),
valid AS (SELECT * FROM p WHERE ok AND pos BETWEEN 1 AND 200 AND streams IS NOT NULL AND date IS NOT NULL
          AND region <> '' AND region <> 'global'),
win AS (SELECT region, date, max((received_at, file)) AS w FROM valid GROUP BY ALL),
winners AS (SELECT v.* FROM valid v JOIN win ON v.region = win.region AND v.date = win.date
            AND v.received_at = win.w[1] AND v.file = win.w[2])
SELECT position, track_name, artist, streams, url, date, region, loaded_at FROM chart_rows c
WHERE NOT EXISTS (SELECT 1 FROM win WHERE win.region = c.region AND win.date = c.date)
UNION ALL
SELECT CAST(pos AS DOUBLE), track_name, artist, streams, url, date, region, received_at FROM winners
