SELECT count(*) FILTER (WHERE regexp_matches(value, '(?s)\[.*,.*\]')) AS n_changed FROM chart_lines
