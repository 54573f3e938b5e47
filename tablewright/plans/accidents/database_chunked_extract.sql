WITH numbered AS (
    SELECT 'collisions' AS table_name, case_id AS key, row_number() OVER (ORDER BY case_id) AS n FROM collisions
    UNION ALL
    SELECT 'parties', party_id::varchar, row_number() OVER (ORDER BY party_id) FROM parties
)
SELECT
    table_name,
    ((n - 1) // 300000 + 1)::int AS chunk_no,
    arg_min(key, n) AS first_key,
    arg_max(key, n) AS last_key,
    count(*) AS n_rows,
    sum(count(*)) OVER (PARTITION BY table_name)::bigint AS table_rows
FROM numbered GROUP BY table_name, chunk_no
