SELECT regexp_extract(file, 'catalog/([^/]+)/', 1) AS ref_country, file, line_no,
         parts[1] AS artist, parts[2] AS song, TRY_CAST(parts[3] AS DOUBLE) AS ranking
  FROM (SELECT file, line_no, string_split(line, chr(9)) AS parts
        FROM (SELECT file, line_no, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
              FROM catalog_lines) WHERE line <> '')
  WHERE len(parts) >= 3 AND regexp_matches(parts[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
