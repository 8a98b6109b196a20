WITH c AS (SELECT file, line_no, regexp_replace(value, '(?s)\[.*,.*\]', '(feat)') AS v,
                  regexp_matches(value, '(?s)\[.*,.*\]') AS changed FROM chart_lines)
SELECT file, line_no, v AS value, changed FROM c
WHERE (CASE WHEN strpos(v, ',') > 0 THEN regexp_extract(v, '(?s)^.*,(.*)$', 1) ELSE v END) <> 'global'
