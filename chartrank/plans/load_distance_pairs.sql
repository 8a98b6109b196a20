SELECT country1, country2, CASE WHEN regexp_matches(distance, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(distance AS DOUBLE) END AS distance FROM distance_pairs
