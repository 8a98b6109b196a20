SELECT CASE WHEN strpos(value, ',') > 0 THEN regexp_extract(value, '(?s)^.*,(.*)$', 1) ELSE value END
         AS region_field, count(*) AS n_lines
FROM chart_lines GROUP BY 1
