WITH flats AS (
    SELECT
        *,
        coalesce(nullif(regexp_extract(locality_name, '(?s)\p{Lu}.*'), ''), locality_name, 'неизвестно') AS locality
    FROM listings
)
SELECT
    locality,
    row_number() OVER (ORDER BY count(*) DESC, locality)::int AS rank,
    count(*) AS listings,
    median(last_price / nullif(total_area, 0)) AS median_price_per_m2
FROM flats GROUP BY locality QUALIFY rank <= 10
