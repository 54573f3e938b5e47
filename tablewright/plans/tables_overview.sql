WITH loans AS (
    SELECT * REPLACE (
        if(isnan(days_employed), NULL, days_employed) AS days_employed,
        if(isnan(total_income), NULL, total_income) AS total_income
    )
    FROM borrowers
), texts AS (
    SELECT 'messages' AS table_name, list_value(*COLUMNS(*)) AS cells
    FROM (SELECT COLUMNS(*)::varchar FROM messages)
    UNION ALL
    SELECT 'purchases' AS table_name, list_value(*COLUMNS(*)) AS cells
    FROM (SELECT COLUMNS(*)::varchar FROM purchases)
    UNION ALL
    SELECT 'borrowers' AS table_name, list_value(*COLUMNS(*)) AS cells
    FROM (SELECT COLUMNS(*)::varchar FROM loans)
    UNION ALL
    SELECT 'car_ads' AS table_name, list_value(*COLUMNS(*)) AS cells
    FROM (SELECT COLUMNS(*)::varchar FROM car_ads)
    UNION ALL
    SELECT 'taxi_orders' AS table_name, list_value(*COLUMNS(*)) AS cells
    FROM (SELECT COLUMNS(*)::varchar FROM taxi_orders)
)
SELECT
    table_name,
    max(len(cells))::int AS n_columns,
    count(*) AS n_rows,
    count(*) - count(DISTINCT cells) AS repeated_rows,
    count(*) FILTER (gaps > 0) AS incomplete_rows,
    sum(gaps)::bigint AS missing_cells
FROM (SELECT *, len(list_filter(cells, lambda cell: cell IS NULL OR cell = '')) AS gaps FROM texts)
GROUP BY table_name
