WITH arcs AS (
    SELECT
        heat_key,
        date_diff('microsecond', begin_time, end_time) / 1e6 AS duration,
        if(isnan(active_power), NULL, active_power) AS a,
        if(isnan(reactive_power), NULL, reactive_power) AS given,
        if(given < 0, a * (avg(a) OVER () / nullif(avg(given) OVER (), 0) - 1), given) AS r
    FROM ladle_log WHERE source = 'arc'
)
SELECT
    heat_key,
    count(*) AS heatings,
    coalesce(sum(duration), 0) AS total_seconds,
    avg(duration) AS mean_seconds,
    max(duration) AS max_seconds,
    avg(a) AS mean_active,
    max(a) AS max_active,
    avg(r) AS mean_reactive,
    coalesce(sum(a * duration), 0) AS energy,
    avg(sqrt(a * a + r * r)) AS mean_apparent,
    avg(1 / sqrt(1 + (r / nullif(a, 0)) ** 2)) AS mean_cos_phi
FROM arcs GROUP BY heat_key
