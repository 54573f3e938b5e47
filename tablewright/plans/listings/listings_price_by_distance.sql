WITH flats AS (
    SELECT
        *,
        coalesce(nullif(regexp_extract(locality_name, '(?s)\p{Lu}.*'), ''), locality_name, 'неизвестно') AS locality
    FROM listings
), rings AS (
    SELECT
        greatest(ceil((citycenters_nearest - 5) / 1000), 1)::int AS km,
        count(*) AS listings,
        avg(last_price) AS mean_price
    FROM flats
    WHERE locality = (SELECT locality FROM flats GROUP BY locality ORDER BY count(*) DESC, locality LIMIT 1)
        AND NOT isnan(citycenters_nearest) AND citycenters_nearest >= 0
    GROUP BY km
)
SELECT *, 100 * (mean_price / nullif(lag(mean_price) OVER (ORDER BY km), 0) - 1) AS change_percent FROM rings
