WITH cells AS (
    SELECT row_no, name, if(isnan(value), NULL, value) AS x, x - avg(x) OVER (PARTITION BY name) AS deviation
    FROM listings UNPIVOT INCLUDE NULLS (value FOR name IN (
        last_price, total_area, kitchen_area, floors_total, citycenters_nearest, days_exposition
    ))
), shapes AS (
    SELECT name, max(x) > min(x) AND abs(avg(deviation ** 3)) > avg(deviation ** 2) ** 1.5 AS skewed
    FROM cells GROUP BY name
), logarithms AS (
    SELECT row_no, name, if(skewed, ln(1 + if(x > -1, x, 0)), NULL) AS y FROM cells JOIN shapes USING (name)
)
SELECT
    row_no,
    max(y) FILTER (name = 'last_price') AS log_last_price,
    max(y) FILTER (name = 'total_area') AS log_total_area,
    max(y) FILTER (name = 'kitchen_area') AS log_kitchen_area,
    max(y) FILTER (name = 'floors_total') AS log_floors_total,
    max(y) FILTER (name = 'citycenters_nearest') AS log_citycenters_nearest,
    max(y) FILTER (name = 'days_exposition') AS log_days_exposition
FROM logarithms GROUP BY row_no
