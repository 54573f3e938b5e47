WITH cells AS (
    SELECT row_no, first_day_exposition < '2019-01-01' AS is_train, name, if(isnan(value), NULL, value) AS x
    FROM listings UNPIVOT INCLUDE NULLS (value FOR name IN (last_price, living_area))
), fitted AS (
    SELECT
        name,
        avg(x) AS mean,
        stddev_pop(x) AS deviation,
        median(x) AS middle,
        quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS box,
        min(x) AS low,
        max(x) - min(x) AS span
    FROM cells WHERE is_train GROUP BY name
), scaled AS (
    SELECT
        *,
        (x - mean) / if(span = 0, 1, deviation) AS standard,
        (x - middle) / if(box = 0, 1, box) AS robust,
        (x - low) / if(span = 0, 1, span) AS share,
        CASE WHEN share < 0 THEN 0 WHEN share > 1 THEN 1 ELSE share END AS minmax
    FROM cells LEFT JOIN fitted USING (name)
)
SELECT
    row_no,
    is_train,
    max(standard) FILTER (name = 'last_price') AS last_price_standard,
    max(robust) FILTER (name = 'last_price') AS last_price_robust,
    max(minmax) FILTER (name = 'last_price') AS last_price_minmax,
    max(standard) FILTER (name = 'living_area') AS living_area_standard,
    max(robust) FILTER (name = 'living_area') AS living_area_robust,
    max(minmax) FILTER (name = 'living_area') AS living_area_minmax
FROM scaled GROUP BY row_no, is_train
