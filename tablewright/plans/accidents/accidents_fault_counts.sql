WITH levels AS (
    SELECT
        unnest(['weather_1', 'vehicle_age']) AS factor,
        coalesce(unnest([weather_1, vehicle.vehicle_age::varchar]), 'unknown') AS level,
        at_fault
    FROM parties JOIN collisions USING (case_id)
    WHERE vehicle IS NOT NULL AND collision_date < '2012-05-01'
)
SELECT *, count(*) AS parties, count(*) / sum(count(*)) OVER (PARTITION BY factor, level) AS share
FROM levels GROUP BY factor, level, at_fault
