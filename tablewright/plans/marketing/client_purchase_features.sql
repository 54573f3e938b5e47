WITH baskets AS (
    SELECT client_id, median(items::double) AS avg_items_per_order, avg(cost) AS avg_order_sum
    FROM (
        SELECT client_id, sum(quantity) AS items, sum(quantity * price) AS cost
        FROM purchases WHERE message_id IS NOT NULL GROUP BY client_id, message_id
    )
    GROUP BY client_id
), gaps AS (
    SELECT client_id, coalesce(avg(gap), -1) AS avg_interval_days
    FROM (
        SELECT client_id, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap
        FROM (SELECT DISTINCT client_id, purchase_date AS day FROM purchases)
    )
    GROUP BY client_id
), clients AS (
    SELECT
        client_id,
        ((SELECT max(event_date) FROM messages) - max(purchase_date))::int AS days_from_last_purchase,
        sum(quantity * price) AS lifetime_value,
        sum(quantity * price) / nullif(sum(quantity), 0) AS avg_item_price
    FROM purchases GROUP BY client_id
)
SELECT
    client_id, days_from_last_purchase, if(days_from_last_purchase > 360, 1, 0) AS churn_flag,
    avg_items_per_order, avg_order_sum, lifetime_value, avg_item_price, avg_interval_days
FROM clients JOIN gaps USING (client_id) LEFT JOIN baskets USING (client_id)
