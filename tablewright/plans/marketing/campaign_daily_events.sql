SELECT
    event_date,
    bulk_campaign_id,
    count(*) FILTER (event = 'send') AS count_send,
    count(*) FILTER (event = 'open') AS count_open,
    count(*) FILTER (event = 'click') AS count_click,
    count(*) FILTER (event = 'purchase') AS count_purchase,
    count(*) FILTER (event = 'unsubscribe') AS count_unsubscribe,
    count(*) FILTER (event = 'hbq_spam') AS count_hbq_spam,
    count(*) FILTER (event = 'hard_bounce') AS count_hard_bounce,
    count(*) FILTER (event = 'soft_bounce') AS count_soft_bounce,
    count(*) FILTER (event = 'subscribe') AS count_subscribe,
    count(*) FILTER (event = 'complain') AS count_complain,
    count(*) FILTER (event = 'close') AS count_close,
    count(DISTINCT client_id) FILTER (event = 'send') AS nunique_send,
    count(DISTINCT client_id) FILTER (event = 'open') AS nunique_open,
    count(DISTINCT client_id) FILTER (event = 'click') AS nunique_click,
    count(DISTINCT client_id) FILTER (event = 'purchase') AS nunique_purchase,
    count(DISTINCT client_id) FILTER (event = 'unsubscribe') AS nunique_unsubscribe,
    count(DISTINCT client_id) FILTER (event = 'hbq_spam') AS nunique_hbq_spam,
    count(DISTINCT client_id) FILTER (event = 'hard_bounce') AS nunique_hard_bounce,
    count(DISTINCT client_id) FILTER (event = 'soft_bounce') AS nunique_soft_bounce,
    count(DISTINCT client_id) FILTER (event = 'subscribe') AS nunique_subscribe,
    count(DISTINCT client_id) FILTER (event = 'complain') AS nunique_complain,
    count(DISTINCT client_id) FILTER (event = 'close') AS nunique_close
FROM messages WHERE bulk_campaign_id IS NOT NULL GROUP BY event_date, bulk_campaign_id
