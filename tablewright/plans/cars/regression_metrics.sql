WITH guessed AS (
    SELECT
        price::double AS actual,
        avg(price) OVER () AS mean,
        median(price::double) OVER () AS median,
        avg(price) OVER (PARTITION BY registration_year) AS year_mean
    FROM car_ads
), scores AS (
    SELECT
        predictor,
        count(*) AS n,
        avg(abs(actual - guess)) AS mae,
        avg((actual - guess) ** 2) AS mse,
        sqrt(mse) AS rmse,
        max(abs(actual - guess)) AS max_error,
        1 - mse / nullif(var_pop(actual), 0) AS r2,
        100 * avg(if(actual = guess, 0, 2 * abs(actual - guess) / (abs(actual) + abs(guess)))) AS smape,
        rmse < 2500 AS goal_met
    FROM guessed UNPIVOT (guess FOR predictor IN (mean, median, year_mean)) GROUP BY predictor
)
SELECT *, row_number() OVER (ORDER BY rmse, predictor)::int AS rank FROM scores
