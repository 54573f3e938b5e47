WITH supported AS (
    SELECT
        unnest(['director', 'producer', 'studio', 'genre']) AS role,
        unnest([director, producer, film_studio, genres]) AS makers,
        unnest([500e6, 500e6, 400e6, 10e6]) AS bar,
        if(isnan(box_office), NULL, box_office) AS takings,
        trim(regexp_replace(ratings, '[\s\v\x85\pZ]+', ' ', 'g')) AS written,
        try_cast(regexp_extract(written, '^([0-9]+(\.[0-9]+)?)%?$', 1) AS double)
            / if(ends_with(written, '%'), 10, 1) AS rating,
        if(NOT isnan(refundable_support), refundable_support, 0)
            + if(NOT isnan(nonrefundable_support), nonrefundable_support, 0) AS support
    FROM films WHERE financing_source IS NOT NULL AND support > 0
)
SELECT
    role,
    trim(regexp_replace(split_part(makers, ',', 1), '[\s\v\x85\pZ]+', ' ', 'g')) AS name,
    count(*) AS films,
    median(rating) AS median_rating,
    median(takings) AS median_box_office,
    coalesce(median_rating > 8 + 1e-9, false) AS high_rating,
    coalesce(median_box_office > bar, false) AS high_box_office
FROM supported WHERE makers IS NOT NULL GROUP BY role, name, bar HAVING high_rating OR high_box_office
