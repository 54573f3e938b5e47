WITH measures AS (
    SELECT
        name,
        if(NOT isnan(value), heart_attack_risk, NULL) AS class,
        if(class IS NULL, NULL, value) AS x,
        avg(x) OVER (PARTITION BY name) AS overall,
        avg(x) OVER (PARTITION BY name, class) AS class_mean,
        var_pop(x) OVER (PARTITION BY name, class) AS class_variance
    FROM patients UNPIVOT INCLUDE NULLS (
        value FOR name IN (COLUMNS(* EXCLUDE (row_no, upload_file, id, gender, heart_attack_risk)))
    )
), lines AS (
    SELECT
        name,
        count(*) FILTER (NOT isnan(value)) AS n,
        nullif(corr(value, last_price) FILTER (NOT isnan(value)), 'nan') AS r
    FROM listings UNPIVOT INCLUDE NULLS (value FOR name IN (
        total_area, ceiling_height, floors_total, living_area, kitchen_area, balcony, airports_nearest,
        citycenters_nearest, parks_around3000, parks_nearest, ponds_around3000, ponds_nearest,
        days_exposition
    ))
    GROUP BY name
), scores AS (
    SELECT
        'classification' AS task,
        name AS feature,
        count(x) AS n,
        sum((class_mean - overall) ** 2) / nullif(count(DISTINCT class) - 1, 0)
            * (count(x) - count(DISTINCT class)) / nullif(sum(class_variance), 0) AS f_score
    FROM measures GROUP BY name
    UNION ALL
    SELECT 'regression', name, n, if(n >= 3, (n - 2) * r * r / nullif(1 - r * r, 0), NULL) FROM lines
)
SELECT
    *,
    row_number() OVER (PARTITION BY task ORDER BY f_score DESC NULLS LAST, feature)::int AS rank,
    rank <= 7 AND f_score IS NOT NULL AS selected
FROM scores
