WITH funded AS (
    SELECT
        budget,
        if(isnan(box_office), NULL, box_office) AS takings,
        if(NOT isnan(refundable_support), refundable_support, 0)
            + if(NOT isnan(nonrefundable_support), nonrefundable_support, 0) AS support
    FROM films WHERE NOT isnan(budget) AND budget > 0
), edges AS (
    SELECT 'width' AS method, if(step = 10, most, fewest + (most - fewest) * step / 10) AS edge
    FROM (SELECT min(budget) AS fewest, max(budget) AS most, unnest(range(11)) AS step FROM funded)
    UNION
    SELECT 'quantile', unnest(quantile_cont(budget, [0, 0.2, 0.4, 0.6, 0.8, 1])) FROM funded
), bins AS (
    SELECT
        method,
        row_number() OVER rising::int AS bin,
        edge AS low,
        coalesce(lead(edge) OVER rising, edge) AS high
    FROM edges WHERE edge IS NOT NULL
    WINDOW rising AS (PARTITION BY method ORDER BY edge)
    QUALIFY high > low OR bin = 1
)
SELECT
    bins.*,
    count(budget) AS films,
    coalesce(sum(support), 0) AS total_support,
    avg(takings) AS mean_box_office,
    median(takings) AS median_box_office
FROM bins LEFT JOIN funded ON budget <= high AND (budget > low OR bin = 1)
GROUP BY ALL
