WITH flats AS (
    SELECT
        * REPLACE (
            if(isnan(ceiling_height), NULL, ceiling_height) AS ceiling_height,
            if(isnan(living_area), NULL, living_area) AS living_area,
            if(isnan(kitchen_area), NULL, kitchen_area) AS kitchen_area,
            if(isnan(airports_nearest), NULL, airports_nearest) AS airports_nearest
        ),
        coalesce(nullif(regexp_extract(locality_name, '(?s)\p{Lu}.*'), ''), locality_name, 'неизвестно') AS locality
    FROM listings
), ceilings AS (
    SELECT
        *,
        median(ceiling_height) OVER (PARTITION BY locality) AS usual,
        if(ceiling_height < 2, usual, ceiling_height) AS raised,
        if(raised > 9, raised / 10, raised) AS lowered
    FROM flats
), main AS (
    SELECT median(airports_nearest) FROM flats GROUP BY locality ORDER BY count(*) DESC, locality LIMIT 1
)
SELECT
    row_no,
    if(lowered = 10, usual, lowered) AS ceiling_height,
    if(rooms = 0, 1, rooms) AS rooms,
    if(living_area + kitchen_area > total_area, total_area - living_area, kitchen_area) AS kitchen_area,
    if(airports_nearest = 0, (SELECT * FROM main), airports_nearest) AS airports_nearest,
    last_price / nullif(total_area, 0) AS price_per_m2,
    (isodow(first_day_exposition) - 1)::int AS weekday,
    month(first_day_exposition)::int AS month,
    year(first_day_exposition)::int AS year,
    CASE WHEN floor = 1 THEN 'first' WHEN floor = floors_total THEN 'last' ELSE 'other' END AS floor_type
FROM ceilings
