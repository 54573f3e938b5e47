WITH typical AS (
    SELECT total_area AS x, last_price AS y FROM listings
    QUALIFY total_area <= quantile_cont(total_area, 0.95) OVER ()
        AND living_area <= quantile_cont(if(isnan(living_area), NULL, living_area), 0.95) OVER ()
        AND kitchen_area <= quantile_cont(if(isnan(kitchen_area), NULL, kitchen_area), 0.95) OVER ()
        AND rooms <= quantile_cont(rooms, 0.95) OVER ()
        AND last_price <= quantile_cont(last_price, 0.95) OVER ()
), placed AS (
    SELECT
        *,
        30 * (x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0) AS across,
        30 * (y - min(y) OVER ()) / nullif(max(y) OVER () - min(y) OVER (), 0) AS up
    FROM typical
)
SELECT
    least(30, floor(coalesce(across, 0) + 1e-9) + 1)::int AS x_bin,
    least(30, floor(coalesce(up, 0) + 1e-9) + 1)::int AS y_bin,
    count(*) AS n,
    avg(x) AS mean_area,
    avg(y) AS mean_price
FROM placed GROUP BY x_bin, y_bin
