WITH paths AS (
    SELECT *, CASE
        WHEN regexp_full_match(category_ids, $$ *\[ *(('[^']*'|None)( *, *('[^']*'|None))*)? *\] *$$)
        THEN regexp_extract_all(category_ids, $$'([^']*)'|None$$, 1)
    END AS path
    FROM purchases
), ends AS (
    SELECT
        client_id,
        if(regexp_full_match(path[1], '[0-9]{1,9}'), path[1], '-1')::int AS top,
        coalesce(list_filter(path, lambda item: regexp_full_match(item, '[0-9]{1,9}'))[-1]::int, -1) AS leaf
    FROM paths
), counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY client_id, top) AS top_rows,
        count(*) OVER (PARTITION BY client_id, leaf) AS leaf_rows
    FROM ends
)
SELECT
    client_id,
    first(top ORDER BY top_rows DESC, top) AS fav_category_top,
    first(leaf ORDER BY leaf_rows DESC, leaf) AS fav_category_last,
    max(top_rows) / count(*) AS top_category_share
FROM counted GROUP BY client_id
