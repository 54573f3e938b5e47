WITH given AS (
    SELECT
        row_no,
        if(isnan(budget), NULL, budget) AS budget,
        trim(regexp_replace(ratings, '[\s\v\x85\pZ]+', ' ', 'g')) AS written,
        try_cast(regexp_extract(written, '^([0-9]+(\.[0-9]+)?)%?$', 1) AS double)
            / if(ends_with(written, '%'), 10, 1) AS rating,
        trim(regexp_replace(film_type, '[\s\v\x85\pZ]+', ' ', 'g')) AS kind,
        trim(regexp_replace(genres, '[\s\v\x85\pZ]+', ' ', 'g')) AS genre,
        trim(regexp_replace(age_restriction, '[\s\v\x85\pZ]+', ' ', 'g')) AS age,
        trim(regexp_replace(production_country, '[\s\v\x85\pZ]+', ' ', 'g')) AS country,
        trim(regexp_replace(director, '[\s\v\x85\pZ]+', ' ', 'g')) AS maker
    FROM films
), budget_by_5 AS (
    SELECT * REPLACE (coalesce(budget, median(budget) OVER (
        PARTITION BY kind, genre, age, country, maker
    )) AS budget) FROM given
), budget_by_4 AS (
    SELECT * REPLACE (coalesce(budget, median(budget) OVER (
        PARTITION BY kind, genre, age, country
    )) AS budget) FROM budget_by_5
), budget_by_3 AS (
    SELECT * REPLACE (coalesce(budget, median(budget) OVER (
        PARTITION BY kind, genre, age
    )) AS budget) FROM budget_by_4
), budget_by_2 AS (
    SELECT * REPLACE (coalesce(budget, median(budget) OVER (
        PARTITION BY kind, genre
    )) AS budget) FROM budget_by_3
), budget_by_1 AS (
    SELECT * REPLACE (coalesce(budget, median(budget) OVER (
        PARTITION BY kind
    )) AS budget) FROM budget_by_2
), budget_by_0 AS (
    SELECT * REPLACE (coalesce(budget, median(budget) OVER ()) AS budget) FROM budget_by_1
), rating_by_6 AS (
    SELECT * REPLACE (coalesce(rating, median(rating) OVER (
        PARTITION BY budget, kind, genre, age, country, maker
    )) AS rating) FROM budget_by_0
), rating_by_5 AS (
    SELECT * REPLACE (coalesce(rating, median(rating) OVER (
        PARTITION BY budget, kind, genre, age, country
    )) AS rating) FROM rating_by_6
), rating_by_4 AS (
    SELECT * REPLACE (coalesce(rating, median(rating) OVER (
        PARTITION BY budget, kind, genre, age
    )) AS rating) FROM rating_by_5
), rating_by_3 AS (
    SELECT * REPLACE (coalesce(rating, median(rating) OVER (
        PARTITION BY budget, kind, genre
    )) AS rating) FROM rating_by_4
), rating_by_2 AS (
    SELECT * REPLACE (coalesce(rating, median(rating) OVER (
        PARTITION BY budget, kind
    )) AS rating) FROM rating_by_3
), rating_by_1 AS (
    SELECT * REPLACE (coalesce(rating, median(rating) OVER (
        PARTITION BY budget
    )) AS rating) FROM rating_by_2
), rating_by_0 AS (
    SELECT * REPLACE (coalesce(rating, median(rating) OVER ()) AS rating) FROM rating_by_1
)
SELECT row_no, budget, rating FROM rating_by_0
