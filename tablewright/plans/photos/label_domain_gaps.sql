WITH counts AS (
    SELECT coalesce(p_size, expected)::int AS value, count(p_size) AS n_rows
    FROM part FULL JOIN (SELECT unnest(range(1, 101)) AS expected) ON p_size = expected
    WHERE value IS NOT NULL GROUP BY value
)
SELECT
    *,
    CASE WHEN value NOT BETWEEN 1 AND 100 THEN 'unexpected' WHEN n_rows > 0 THEN 'present' ELSE 'absent' END
        AS status,
    sum(n_rows) OVER (ORDER BY value) / nullif(sum(n_rows) OVER (), 0) AS cumulative_share
FROM counts
