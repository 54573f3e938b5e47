WITH sums AS (
    SELECT stand_id, date_trunc('hour', ts) AS hour_start, sum(num_orders) AS total FROM taxi_orders GROUP BY ALL
), hours AS (
    SELECT stand_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM sums GROUP BY stand_id
), series AS (
    SELECT stand_id, hour_start, coalesce(total, 0)::bigint AS num_orders
    FROM hours LEFT JOIN sums USING (stand_id, hour_start)
), centred AS (
    SELECT stand_id, hour_start, num_orders - avg(num_orders) OVER (PARTITION BY stand_id) AS x FROM series
), products AS (
    SELECT a.stand_id, lag::int AS lag, count(*) AS pairs, sum(a.x * b.x) AS summed
    FROM (SELECT *, unnest(range(191)) AS lag FROM centred) a
    JOIN centred b ON a.stand_id = b.stand_id AND b.hour_start = a.hour_start + to_hours(lag)
    GROUP BY ALL
)
SELECT stand_id, lag, pairs, summed / nullif(arg_min(summed, lag) OVER (PARTITION BY stand_id), 0) AS acf
FROM products
