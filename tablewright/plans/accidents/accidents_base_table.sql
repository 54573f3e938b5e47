WITH joined AS (
    SELECT *, unnest(vehicle) FROM parties JOIN collisions USING (case_id)
    WHERE collision_date > '2008-12-31' AND collision_date < '2012-12-31' AND collision_damage <> 'scratch'
        AND party_type = 'car' AND vehicle.vehicle_age < 11
), tidy AS (
    SELECT
        party_id, collision_date, party_number, at_fault,
        coalesce(lower(trim(regexp_replace(
            COLUMNS('weather|road|lighting|location|pcf|type|direction|control|sobriety|transmission'),
            '[\s\v\x85\pZ]+', ' ', 'g'
        ))), 'unknown'),
        if(
            NOT isnan(COLUMNS('intersection|cellphone_in_use|insurance_premium')),
            COLUMNS('intersection|cellphone_in_use|insurance_premium'),
            -1
        ),
        coalesce(vehicle_age, -1) AS vehicle_age,
        day(collision_date)::int AS day_of_month,
        (isodow(collision_date) - 1)::int AS day_of_week,
        if(regexp_full_match(collision_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}'), collision_time[:2], '-1')::int
            AS hour
    FROM joined
)
SELECT
    party_id, collision_date, weather_1, road_surface, lighting, intersection, location_type,
    pcf_violation_category, type_of_collision, road_condition_1, direction, county_city_location,
    county_location, control_device, party_number, at_fault, party_sobriety, cellphone_in_use,
    insurance_premium, vehicle_type, vehicle_age, vehicle_transmission, day_of_month, day_of_week, hour,
    sin(2 * pi() * day_of_month / 31) AS day_of_month_sin,
    cos(2 * pi() * day_of_month / 31) AS day_of_month_cos,
    sin(2 * pi() * day_of_week / 7) AS day_of_week_sin,
    cos(2 * pi() * day_of_week / 7) AS day_of_week_cos,
    sin(2 * pi() * hour / 24) AS hour_sin,
    cos(2 * pi() * hour / 24) AS hour_cos
FROM tidy
