WITH paths AS (
    SELECT *, CASE
        WHEN regexp_full_match(category_ids, $$ *\[ *(('[^']*'|None)( *, *('[^']*'|None))*)? *\] *$$)
        THEN regexp_extract_all(category_ids, $$'([^']*)'|None$$, 1)
    END AS path
    FROM purchases
), channels AS (
    SELECT client_id, message_id, min(channel) AS via FROM messages GROUP BY ALL
), cells AS (
    SELECT
        coalesce(via, 'none') AS channel,
        if(regexp_full_match(path[1], '[0-9]{1,9}'), path[1], '-1')::int AS top_category,
        count(DISTINCT client_id) AS clients,
        sum(quantity)::bigint AS items,
        sum(quantity * price) AS revenue
    FROM paths LEFT JOIN channels USING (client_id, message_id) GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY channel), 0) AS channel_share FROM cells
