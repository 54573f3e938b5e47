WITH motorists AS (
    SELECT
        at_fault, weather_1, road_surface, road_condition_1, lighting, location_type, county_location, direction,
        control_device, vehicle.vehicle_type, vehicle.vehicle_transmission,
        vehicle.vehicle_age::varchar AS vehicle_age,
        if(regexp_full_match(collision_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}'), collision_time[:2], '-1')
            ::int::varchar AS hour,
        if(NOT isnan(insurance_premium) AND insurance_premium >= 0, floor(insurance_premium / 10) * 10, -1)
            ::bigint::varchar AS insurance_premium
    FROM parties JOIN collisions USING (case_id)
    WHERE collision_date BETWEEN '2012-01-01' AND '2012-05-31' AND collision_damage <> 'scratch'
        AND party_type = 'car' AND vehicle.vehicle_age < 11
)
SELECT
    factor,
    coalesce(lower(trim(regexp_replace(cell, '[\s\v\x85\pZ]+', ' ', 'g'))), 'unknown') AS level,
    count(*) AS parties,
    avg(at_fault) AS fault_rate
FROM motorists UNPIVOT INCLUDE NULLS (cell FOR factor IN (COLUMNS(* EXCLUDE (at_fault))))
GROUP BY factor, level
