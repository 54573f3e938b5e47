WITH months AS (
    SELECT
        month(collision_date)::int AS month,
        nullif(count(*) FILTER (isodow(collision_date) = 1), 0) AS monday,
        nullif(count(*) FILTER (isodow(collision_date) = 2), 0) AS tuesday,
        nullif(count(*) FILTER (isodow(collision_date) = 3), 0) AS wednesday,
        nullif(count(*) FILTER (isodow(collision_date) = 4), 0) AS thursday,
        nullif(count(*) FILTER (isodow(collision_date) = 5), 0) AS friday,
        nullif(count(*) FILTER (isodow(collision_date) = 6), 0) AS saturday,
        nullif(count(*) FILTER (isodow(collision_date) = 7), 0) AS sunday,
        count(*) / count(DISTINCT isodow(collision_date)) AS month_mean
    FROM collisions GROUP BY ALL
)
SELECT *, avg(month_mean) OVER () AS mean_of_means, month_mean >= mean_of_means - 1e-9 AS busy FROM months
