WITH sums AS (
    SELECT stand_id, date_trunc('hour', ts) AS hour_start, sum(num_orders) AS total FROM taxi_orders GROUP BY ALL
), hours AS (
    SELECT stand_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM sums GROUP BY stand_id
), series AS (
    SELECT stand_id, hour_start, coalesce(total, 0)::bigint AS num_orders
    FROM hours LEFT JOIN sums USING (stand_id, hour_start)
), trends AS (
    SELECT *, CASE WHEN count(*) OVER earlier + count(*) OVER later = 48
        THEN (sum(num_orders) OVER earlier + sum(num_orders) OVER later) / 48
    END AS trend
    FROM series
    WINDOW
        earlier AS (PARTITION BY stand_id ORDER BY hour_start ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING),
        later AS (PARTITION BY stand_id ORDER BY hour_start ROWS BETWEEN 11 PRECEDING AND 12 FOLLOWING)
    QUALIFY count(*) OVER (PARTITION BY stand_id) >= 48
), phases AS (
    SELECT stand_id, hour(hour_start) AS phase, avg(num_orders - trend) AS lift FROM trends GROUP BY ALL
), parts AS (
    SELECT trends.*, lift - mean_lift AS seasonal, num_orders - trend - seasonal AS residual
    FROM trends JOIN (SELECT *, avg(lift) OVER (PARTITION BY stand_id) AS mean_lift FROM phases) rhythm
        ON rhythm.stand_id = trends.stand_id AND phase = hour(hour_start)
), thirds AS (
    SELECT
        *,
        count(residual) OVER (PARTITION BY stand_id ORDER BY hour_start) - 1 AS i,
        count(residual) OVER (PARTITION BY stand_id) AS m,
        CASE WHEN residual IS NULL THEN NULL WHEN i < m // 3 THEN 1 WHEN i < 2 * m // 3 THEN 2 ELSE 3 END AS third
    FROM parts
)
SELECT * EXCLUDE (i, m), stddev_samp(residual) OVER (PARTITION BY stand_id, third) AS third_std FROM thirds
