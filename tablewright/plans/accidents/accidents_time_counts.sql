SELECT 'month' AS grain, strftime(collision_date, '%Y-%m') AS period, count(*) AS collisions
FROM collisions GROUP BY period
UNION ALL
SELECT
    'time_slot',
    CASE
        WHEN regexp_full_match(collision_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}') THEN collision_time[:4] || '0'
        ELSE 'unknown'
    END AS period,
    count(*)
FROM collisions GROUP BY period
