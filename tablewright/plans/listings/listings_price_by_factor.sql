SELECT
    factor,
    level,
    count(*) AS listings,
    avg(last_price) AS mean_price,
    avg(total_area) AS mean_area,
    avg(last_price / nullif(total_area, 0)) AS mean_price_per_m2
FROM (
    SELECT
        last_price,
        total_area,
        rooms::varchar AS rooms,
        CASE WHEN floor = 1 THEN 'first' WHEN floor = floors_total THEN 'last' ELSE 'other' END AS floor_type,
        (isodow(first_day_exposition) - 1)::varchar AS weekday,
        month(first_day_exposition)::varchar AS month,
        year(first_day_exposition)::varchar AS year
    FROM listings
) UNPIVOT (level FOR factor IN (rooms, floor_type, weekday, month, year))
GROUP BY factor, level
