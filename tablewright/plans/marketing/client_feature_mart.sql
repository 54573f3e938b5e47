WITH known AS (
    SELECT *, max(purchase_date) OVER () - 90 - purchase_date AS age FROM purchases QUALIFY age >= 0
), mail AS (
    SELECT * FROM messages WHERE event_date <= (SELECT max(purchase_date) - 90 FROM purchases)
), returned AS (
    SELECT client_id FROM purchases WHERE purchase_date > (SELECT max(purchase_date) - 90 FROM purchases)
), bought AS (
    SELECT
        client_id,
        (client_id IN (SELECT client_id FROM returned))::int AS target,
        min(age)::int AS days_from_last_purchase,
        count(DISTINCT message_id) FILTER (age <= 30) AS purchases_30d,
        sum(if(age <= 30, quantity, 0))::bigint AS items_30d,
        sum(if(age <= 30, quantity * price, 0)) AS cost_30d,
        count(DISTINCT message_id) FILTER (age <= 180) AS purchases_180d,
        sum(if(age <= 180, quantity, 0))::bigint AS items_180d,
        sum(if(age <= 180, quantity * price, 0)) AS cost_180d,
        count(DISTINCT message_id) AS purchases_all,
        sum(quantity)::bigint AS items_all,
        sum(quantity * price) AS cost_all
    FROM known GROUP BY client_id
), gaps AS (
    SELECT client_id, coalesce(avg(gap), -1) AS avg_interval_days
    FROM (
        SELECT client_id, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap
        FROM (SELECT DISTINCT client_id, purchase_date AS day FROM known)
    )
    GROUP BY client_id
), mailed AS (
    SELECT
        client_id,
        count(DISTINCT message_id) AS messages,
        count(*) FILTER (event = 'open') AS opens,
        count(*) FILTER (event = 'click') AS clicks,
        first(event ORDER BY event_rows DESC, event) AS pop_event,
        count(*) - count(DISTINCT (bulk_campaign_id, message_id, event, channel, event_date, created_at)) AS dups
    FROM (SELECT *, count(*) OVER (PARTITION BY client_id, event) AS event_rows FROM mail)
    GROUP BY client_id
)
SELECT
    bought.*,
    avg_interval_days,
    coalesce(mailed.messages, 0) AS messages,
    coalesce(opens, 0) AS opens,
    coalesce(clicks, 0) AS clicks,
    coalesce(pop_event, 'unknown') AS pop_event,
    coalesce(dups, 0) AS dup_count
FROM bought JOIN gaps USING (client_id) LEFT JOIN mailed USING (client_id)
