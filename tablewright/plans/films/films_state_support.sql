WITH supported AS (
    SELECT
        budget,
        if(isnan(box_office), NULL, box_office) AS takings,
        if(NOT isnan(refundable_support), refundable_support, 0)
            + if(NOT isnan(nonrefundable_support), nonrefundable_support, 0) AS support,
        100 * support / budget AS p,
        CASE
            WHEN p <= 0 OR p > 80 THEN 'outside'
            WHEN p <= 20 THEN 'minimal'
            WHEN p <= 40 THEN 'weak'
            WHEN p <= 60 THEN 'medium'
            ELSE 'strong'
        END AS own_level
    FROM films WHERE financing_source IS NOT NULL AND NOT isnan(budget) AND budget > 0 AND support <= budget
)
SELECT
    coalesce(own_level, 'all') AS level,
    count(*) AS films,
    sum(support) AS total_support,
    sum(budget) AS total_budget,
    sum(support) / sum(budget) AS support_share,
    median(takings) AS median_box_office
FROM supported GROUP BY ROLLUP (own_level) HAVING count(*) > 0
