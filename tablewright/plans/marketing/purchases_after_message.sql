WITH sends AS (
    SELECT client_id, message_id, min(event_date) AS send_date FROM messages WHERE event = 'send' GROUP BY ALL
)
SELECT
    s.client_id,
    s.message_id,
    send_date,
    count(DISTINCT purchase_date) AS purchase_days,
    coalesce(sum(quantity), 0)::bigint AS items,
    coalesce(sum(quantity * price), 0) AS revenue,
    (min(purchase_date) - send_date)::int AS days_to_first
FROM sends s
LEFT JOIN purchases p ON p.client_id = s.client_id AND purchase_date BETWEEN send_date AND send_date + 30
GROUP BY s.client_id, s.message_id, send_date
