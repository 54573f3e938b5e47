WITH supported AS (
    SELECT year(show_start_date) AS year, budget,
        coalesce(CASE WHEN NOT isnan(refundable_support * 2) THEN refundable_support END, 0)
            + coalesce(CASE WHEN NOT isnan(nonrefundable_support * 2) THEN nonrefundable_support END, 0) AS support,
        100 * support / budget AS share
    FROM films WHERE financing_source IS NOT NULL AND budget > 0 AND NOT isnan(budget * 2)
)
SELECT year, count(*) AS films, count(DISTINCT support) AS grant_sizes, avg(DISTINCT support) AS mean_grant_size,
    floor(sum(support) FILTER (share > 0 AND share <= 20) / 1e6) AS millions_minimal,
    floor(sum(support) FILTER (share > 20 AND share <= 40) / 1e6) AS millions_weak,
    floor(sum(support) FILTER (share > 40 AND share <= 60) / 1e6) AS millions_medium,
    floor(sum(support) FILTER (share > 60 AND share <= 80) / 1e6) AS millions_strong
FROM supported WHERE support <= budget GROUP BY year
