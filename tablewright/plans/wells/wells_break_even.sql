WITH kept AS (
    SELECT region_no, if(isnan(product), NULL, product) AS reserves, count(*) OVER (PARTITION BY region_no) AS lines
    FROM wells QUALIFY row_no = min(row_no) OVER (PARTITION BY region_no, well_id)
), regions AS (
    SELECT
        region_no,
        count(*) AS wells,
        lines - count(*) AS removed,
        avg(reserves) AS mean_product,
        coalesce(sum(reserves), 0) AS total_product,
        1e10 / 200 / 450000 AS break_even,
        count(*) FILTER (reserves >= 1e10 / 200 / 450000) AS wells_above,
        coalesce(mean_product >= break_even, false) AS pays_on_average,
        450000 * total_product - 1e10 AS total_profit
    FROM kept GROUP BY region_no, lines
)
SELECT *, row_number() OVER (ORDER BY total_profit DESC, region_no) = 1 AS best FROM regions
