SELECT region, count(*) AS n_rows FROM chart_rows GROUP BY region
