WITH sums AS (
    SELECT stand_id, date_trunc('hour', ts) AS hour_start, sum(num_orders) AS total FROM taxi_orders GROUP BY ALL
), hours AS (
    SELECT stand_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM sums GROUP BY stand_id
), series AS (
    SELECT stand_id, hour_start, coalesce(total, 0)::bigint AS num_orders
    FROM hours LEFT JOIN sums USING (stand_id, hour_start)
), profile AS (
    SELECT
        stand_id,
        hour(hour_start)::int AS hour,
        avg(num_orders) FILTER (isodow(hour_start) = 1) AS monday,
        avg(num_orders) FILTER (isodow(hour_start) = 2) AS tuesday,
        avg(num_orders) FILTER (isodow(hour_start) = 3) AS wednesday,
        avg(num_orders) FILTER (isodow(hour_start) = 4) AS thursday,
        avg(num_orders) FILTER (isodow(hour_start) = 5) AS friday,
        avg(num_orders) FILTER (isodow(hour_start) = 6) AS saturday,
        avg(num_orders) FILTER (isodow(hour_start) = 7) AS sunday,
        avg(num_orders) AS all_days
    FROM series GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY stand_id ORDER BY all_days DESC, hour) = 1 AS is_peak FROM profile
