WITH logged AS (
    SELECT client_id, message_id, count(*) AS n FROM messages WHERE event = 'purchase' GROUP BY ALL
), ordered AS (
    SELECT client_id, message_id, count(*) AS n, sum(quantity * price) AS paid FROM purchases GROUP BY ALL
)
SELECT
    client_id,
    message_id,
    coalesce(logged.n, 0) AS events,
    coalesce(ordered.n, 0) AS purchase_rows,
    coalesce(paid, 0) AS revenue,
    CASE WHEN logged.n IS NULL THEN 'order_only' WHEN ordered.n IS NULL THEN 'event_only' ELSE 'both' END AS status
FROM logged FULL JOIN ordered USING (client_id, message_id)
