WITH sold AS (
    SELECT
        days_exposition AS waited,
        last_price / nullif(total_area, 0) AS price,
        quantile_cont(days_exposition, 0.25) OVER () AS q1,
        quantile_cont(days_exposition, 0.75) OVER () AS q3,
        count(*) OVER () AS n
    FROM listings WHERE NOT isnan(days_exposition)
)
SELECT
    CASE
        WHEN waited < q1 THEN 'fast'
        WHEN waited <= q3 THEN 'usual'
        WHEN waited <= q3 + 1.5 * (q3 - q1) THEN 'slow'
        ELSE 'abnormal'
    END AS speed,
    count(*) AS listings,
    min(waited) AS min_days,
    max(waited) AS max_days,
    avg(price) AS mean_price_per_m2,
    count(*) / n AS share
FROM sold GROUP BY speed, n
