WITH cells AS (
    SELECT column_name, cell::double AS x
    FROM car_ads UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        price, registration_year, power, kilometer, registration_month, number_of_pictures, postal_code
    ))
), summary AS (
    SELECT
        column_name,
        count(x) AS n,
        avg(x) AS mean,
        stddev_samp(x) AS std,
        min(x) AS min,
        quantile_cont(x, 0.05) AS p05,
        quantile_cont(x, 0.15) AS p15,
        quantile_cont(x, 0.25) AS p25,
        quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.55) AS p55,
        quantile_cont(x, 0.75) AS p75,
        quantile_cont(x, 0.95) AS p95,
        quantile_cont(x, 0.99) AS p99,
        max(x) AS max,
        p75 + 1.5 * (p75 - p25) AS upper_whisker
    FROM cells GROUP BY column_name
)
SELECT
    *,
    (SELECT count(*) FROM cells WHERE column_name = summary.column_name AND x > upper_whisker) AS n_above_whisker
FROM summary
