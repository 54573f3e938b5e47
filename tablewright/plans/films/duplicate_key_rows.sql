SELECT
    row_no,
    regexp_replace(pu_number, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS licence,
    count(*) OVER (PARTITION BY licence) AS group_size,
    row_number() OVER (PARTITION BY licence ORDER BY row_no) AS position,
    row_no > min(row_no) OVER (PARTITION BY
        title, pu_number, show_start_date, film_type, film_studio, production_country, director, producer,
        age_restriction, refundable_support, nonrefundable_support, financing_source, budget, ratings,
        genres, box_office
    ) AS is_copy
FROM films QUALIFY group_size > 1
