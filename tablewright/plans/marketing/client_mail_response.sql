WITH marked AS (
    SELECT *, bool_or(event = 'send') OVER (PARTITION BY client_id, message_id) AS was_sent FROM messages
)
SELECT
    client_id,
    count(DISTINCT message_id) FILTER (was_sent) AS sent,
    count(DISTINCT message_id) FILTER (was_sent AND event = 'open') AS opened,
    count(DISTINCT message_id) FILTER (was_sent AND event = 'click') AS clicked,
    opened / nullif(sent, 0) AS open_rate,
    clicked / nullif(sent, 0) AS click_rate,
    ((SELECT max(event_date) FROM messages) - max(event_date) FILTER (event = 'open'))::int AS days_since_open
FROM marked GROUP BY client_id
