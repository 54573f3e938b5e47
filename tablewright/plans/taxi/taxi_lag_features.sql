WITH sums AS (
    SELECT stand_id, date_trunc('hour', ts) AS hour_start, sum(num_orders) AS total FROM taxi_orders GROUP BY ALL
), hours AS (
    SELECT stand_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM sums GROUP BY stand_id
), series AS (
    SELECT stand_id, hour_start, coalesce(total, 0)::bigint AS num_orders
    FROM hours LEFT JOIN sums USING (stand_id, hour_start)
)
SELECT
    *,
    hour(hour_start)::int AS hour,
    day(hour_start)::int AS day,
    (isodow(hour_start) - 1)::int AS dayofweek,
    lag(num_orders, 1) OVER in_time AS lag_1,
    lag(num_orders, 2) OVER in_time AS lag_2,
    lag(num_orders, 3) OVER in_time AS lag_3,
    lag(num_orders, 4) OVER in_time AS lag_4,
    lag(num_orders, 5) OVER in_time AS lag_5,
    lag(num_orders, 6) OVER in_time AS lag_6,
    lag(num_orders, 7) OVER in_time AS lag_7,
    lag(num_orders, 8) OVER in_time AS lag_8,
    lag(num_orders, 9) OVER in_time AS lag_9,
    lag(num_orders, 10) OVER in_time AS lag_10,
    lag(num_orders, 11) OVER in_time AS lag_11,
    lag(num_orders, 12) OVER in_time AS lag_12,
    lag(num_orders, 13) OVER in_time AS lag_13,
    lag(num_orders, 14) OVER in_time AS lag_14,
    lag(num_orders, 15) OVER in_time AS lag_15,
    lag(num_orders, 16) OVER in_time AS lag_16,
    lag(num_orders, 17) OVER in_time AS lag_17,
    lag(num_orders, 18) OVER in_time AS lag_18,
    lag(num_orders, 19) OVER in_time AS lag_19,
    lag(num_orders, 20) OVER in_time AS lag_20,
    lag(num_orders, 21) OVER in_time AS lag_21,
    lag(num_orders, 22) OVER in_time AS lag_22,
    lag(num_orders, 23) OVER in_time AS lag_23,
    lag(num_orders, 24) OVER in_time AS lag_24,
    lag(num_orders, 25) OVER in_time AS lag_25,
    lag(num_orders, 26) OVER in_time AS lag_26,
    lag(num_orders, 27) OVER in_time AS lag_27,
    lag(num_orders, 28) OVER in_time AS lag_28,
    lag(num_orders, 29) OVER in_time AS lag_29,
    lag(num_orders, 30) OVER in_time AS lag_30,
    if(count(*) OVER past_week = 168, avg(num_orders) OVER past_week, NULL) AS rolling_mean,
    10 * row_number() OVER in_time > 9 * count(*) OVER (PARTITION BY stand_id) AS is_test
FROM series
WINDOW
    in_time AS (PARTITION BY stand_id ORDER BY hour_start),
    past_week AS (PARTITION BY stand_id ORDER BY hour_start ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
