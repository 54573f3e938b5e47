WITH favourite AS (
    SELECT client_id, event AS pop_event FROM messages GROUP BY client_id, event
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, event) = 1
), different AS (
    SELECT client_id, count(*) AS n FROM (SELECT DISTINCT * FROM messages) GROUP BY client_id
)
SELECT
    client_id,
    count(DISTINCT bulk_campaign_id) AS bulk_campaigns,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT event) AS events,
    count(DISTINCT channel) AS channels,
    min(event_date) AS first_date,
    max(event_date) AS last_date,
    pop_event,
    count(*) FILTER (channel = 'email' AND event = 'click') AS actions_email_click,
    count(*) FILTER (channel = 'email' AND event = 'complain') AS actions_email_complain,
    count(*) FILTER (channel = 'email' AND event = 'hard_bounce') AS actions_email_hard_bounce,
    count(*) FILTER (channel = 'email' AND event = 'hbq_spam') AS actions_email_hbq_spam,
    count(*) FILTER (channel = 'email' AND event = 'open') AS actions_email_open,
    count(*) FILTER (channel = 'email' AND event = 'purchase') AS actions_email_purchase,
    count(*) FILTER (channel = 'email' AND event = 'send') AS actions_email_send,
    count(*) FILTER (channel = 'email' AND event = 'soft_bounce') AS actions_email_soft_bounce,
    count(*) FILTER (channel = 'email' AND event = 'subscribe') AS actions_email_subscribe,
    count(*) FILTER (channel = 'email' AND event = 'unsubscribe') AS actions_email_unsubscribe,
    count(*) FILTER (channel = 'mobile_push' AND event = 'click') AS actions_mobile_push_click,
    count(*) FILTER (channel = 'mobile_push' AND event = 'close') AS actions_mobile_push_close,
    count(*) FILTER (channel = 'mobile_push' AND event = 'hard_bounce') AS actions_mobile_push_hard_bounce,
    count(*) FILTER (channel = 'mobile_push' AND event = 'open') AS actions_mobile_push_open,
    count(*) FILTER (channel = 'mobile_push' AND event = 'purchase') AS actions_mobile_push_purchase,
    count(*) FILTER (channel = 'mobile_push' AND event = 'send') AS actions_mobile_push_send,
    count(*) FILTER (channel = 'mobile_push' AND event = 'soft_bounce') AS actions_mobile_push_soft_bounce,
    count(*) - n AS dup_count,
    (count(*) - n >= 2)::int AS spam_factor
FROM messages JOIN favourite USING (client_id) JOIN different USING (client_id)
GROUP BY client_id, pop_event, n
