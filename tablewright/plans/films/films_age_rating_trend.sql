WITH yearly AS (
    SELECT
        try_cast(regexp_extract(age_restriction, '[0-9]+') AS int) AS age,
        year(show_start_date) AS shown_in,
        sum(box_office) AS takings
    FROM films WHERE age IS NOT NULL AND NOT isnan(box_office) AND shown_in BETWEEN 2015 AND 2019 GROUP BY ALL
)
SELECT
    age,
    sum(takings) FILTER (shown_in = 2015) AS y2015,
    sum(takings) FILTER (shown_in = 2016) AS y2016,
    sum(takings) FILTER (shown_in = 2017) AS y2017,
    sum(takings) FILTER (shown_in = 2018) AS y2018,
    sum(takings) FILTER (shown_in = 2019) AS y2019,
    if(count(*) > 1, regr_slope(takings, shown_in), NULL) AS slope,
    if(count(*) > 1, regr_intercept(takings, shown_in), NULL) AS intercept
FROM yearly GROUP BY age
