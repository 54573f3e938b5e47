SELECT
    column_name,
    regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS value,
    count(*) AS n_rows,
    min(row_no) AS first_row_no
FROM films UNPIVOT (cell FOR column_name IN (pu_number, ratings))
WHERE NOT regexp_full_match(value, if(column_name = 'ratings', '[+-]?[0-9]+(\.[0-9]+)?', '[0-9]+'))
GROUP BY ALL
