WITH types AS (
    SELECT column_name, column_type FROM (DESCRIBE listings)
), cells AS (
    SELECT *, cell IS NULL OR cell = '' OR (column_type = 'DOUBLE' AND cell LIKE '%nan') AS absent
    FROM (SELECT COLUMNS(*)::varchar FROM listings) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    JOIN types USING (column_name)
)
SELECT
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (absent) AS n_missing,
    n_missing / n_rows AS missing_share,
    count(DISTINCT cell) FILTER (NOT absent) AS n_distinct,
    CASE
        WHEN column_type = 'BOOLEAN' THEN 'boolean'
        WHEN column_type LIKE 'TIMESTAMP%' THEN 'time'
        WHEN column_type <> 'VARCHAR' THEN if(n_distinct > 20, 'continuous', 'discrete')
        WHEN n_distinct > 2 THEN 'multi'
        ELSE if(n_distinct = 2, 'binary', 'constant')
    END AS kind,
    missing_share > 0.4 AS sparse
FROM cells GROUP BY column_name, column_type
