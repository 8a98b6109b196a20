SELECT count(DISTINCT region) AS n_regions FROM chart_rows
