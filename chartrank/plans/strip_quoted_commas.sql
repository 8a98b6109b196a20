WITH s AS (SELECT file, line_no, value,
                  array_to_string(list_transform(string_split(value, '"'),
                    lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', '') ELSE x END), '"') AS v
           FROM chart_lines)
SELECT file, line_no, v AS value, v <> value AS changed FROM s
