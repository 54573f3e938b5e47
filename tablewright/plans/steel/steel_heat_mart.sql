WITH readings AS (
    SELECT
        heat_key,
        first(temperature ORDER BY begin_time, temperature) AS start_temperature,
        last(temperature ORDER BY begin_time, temperature) AS final_temperature
    FROM ladle_log WHERE source = 'temp' AND begin_time IS NOT NULL AND NOT isnan(temperature) AND temperature >= 1500
    GROUP BY heat_key HAVING count(*) >= 2
), arcs AS (
    SELECT
        heat_key,
        count(*) AS heatings,
        coalesce(sum(date_diff('microsecond', begin_time, end_time) / 1e6), 0) AS heating_seconds,
        coalesce(avg(if(isnan(active_power), NULL, active_power)), 0) AS mean_active
    FROM ladle_log WHERE source = 'arc' GROUP BY heat_key
), gases AS (
    SELECT heat_key, coalesce(sum(if(isnan(gas), NULL, gas)), 0) AS gas FROM ladle_log WHERE source = 'gas' GROUP BY ALL
), cells AS (
    SELECT
        heat_key,
        source,
        nullif(amounts[slot], 'nan') AS amount,
        times[slot] AS added,
        5 * count(amount) OVER same_slot >= 3 * count(*) OVER same_slot AS usual
    FROM (SELECT *, unnest(range(1, (SELECT max(len(amounts)) + 2 FROM ladle_log))) AS slot FROM ladle_log)
    WHERE source IN ('bulk', 'wire')
    WINDOW same_slot AS (PARTITION BY source, slot)
), wires AS (
    SELECT heat_key, coalesce(sum(amount), 0) AS total_wire, count(amount) AS count_wire
    FROM cells WHERE source = 'wire' GROUP BY heat_key
), bulks AS (
    SELECT
        heat_key,
        coalesce(sum(amount) FILTER (usual), 0) AS total_bulk,
        count(amount) FILTER (usual) AS count_bulk,
        coalesce(sum(gap) FILTER (usual), 0) AS bulk_span_seconds,
        coalesce(avg(gap) FILTER (usual), 0) AS bulk_gap_seconds
    FROM (
        SELECT *, epoch(added - lag(added) OVER (PARTITION BY heat_key, usual ORDER BY added)) AS gap
        FROM cells WHERE source = 'bulk'
    )
    GROUP BY heat_key
)
SELECT *
FROM readings
JOIN arcs USING (heat_key) JOIN gases USING (heat_key) JOIN wires USING (heat_key) JOIN bulks USING (heat_key)
