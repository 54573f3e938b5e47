WITH cases AS (
    SELECT
        case_id,
        collision_date < '2012-01-01' AS is_train,
        coalesce(county_city_location, 'missing') AS place,
        coalesce(county_location, 'missing') AS county,
        coalesce(weather_1, 'missing') AS weather,
        coalesce(pcf_violation_category, 'missing') AS violation
    FROM collisions
), known AS (
    SELECT coalesce(list_sort(list(DISTINCT COLUMNS('place|county|weather|violation'))), [])
    FROM cases WHERE is_train
)
SELECT
    case_id,
    is_train,
    coalesce(list_position(known.place, cases.place), 0) - 1 AS location_code,
    coalesce(list_position(known.county, cases.county), 0) - 1 AS county_code,
    list_transform(known.weather[2:], lambda category: (category = cases.weather)::int) AS weather_onehot,
    list_transform(known.violation[2:], lambda category: (category = cases.violation)::int) AS violation_onehot
FROM cases, known
