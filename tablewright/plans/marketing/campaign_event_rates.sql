WITH sent AS (
    SELECT DISTINCT bulk_campaign_id, client_id, message_id, event FROM messages WHERE bulk_campaign_id IS NOT NULL
    QUALIFY bool_or(event = 'send') OVER (PARTITION BY bulk_campaign_id, client_id, message_id)
)
SELECT
    bulk_campaign_id,
    count(*) FILTER (event = 'send') AS sent,
    count(*) FILTER (event = 'open') / count(*) FILTER (event = 'send') AS open_rate,
    count(*) FILTER (event = 'click') / count(*) FILTER (event = 'send') AS click_rate,
    count(*) FILTER (event = 'purchase') / count(*) FILTER (event = 'send') AS purchase_rate,
    count(*) FILTER (event = 'unsubscribe') / count(*) FILTER (event = 'send') AS unsubscribe_rate
FROM sent GROUP BY bulk_campaign_id
