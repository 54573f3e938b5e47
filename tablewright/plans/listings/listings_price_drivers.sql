WITH numbers AS (
    SELECT
        COLUMNS(* EXCLUDE (row_no, first_day_exposition, locality_name))::double,
        if(locality_name IS NULL, -1e0, dense_rank() OVER (ORDER BY locality_name) - 1) AS locality_name,
        isodow(first_day_exposition) - 1e0 AS weekday,
        month(first_day_exposition)::double AS month,
        year(first_day_exposition)::double AS year
    FROM listings
), links AS (
    SELECT feature, count(if(isnan(x), NULL, x)) AS n, nullif(corr(if(isnan(x), NULL, x), last_price), 'nan') AS r
    FROM numbers UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (last_price))))
    GROUP BY feature
)
SELECT
    *,
    CASE
        WHEN abs(r) < 0.2 THEN 'very weak'
        WHEN abs(r) < 0.4 THEN 'weak'
        WHEN abs(r) < 0.6 THEN 'moderate'
        WHEN abs(r) < 0.8 THEN 'strong'
        WHEN r IS NOT NULL THEN 'very strong'
    END AS strength,
    coalesce(abs(r) >= 0.3, false) AS kept,
    row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature)::int AS rank
FROM links
