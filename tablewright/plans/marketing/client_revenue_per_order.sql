SELECT
    client_id,
    sum(cost) FILTER (age <= 7) / count(DISTINCT message_id) FILTER (age <= 7) AS per_order_7d,
    sum(cost) FILTER (age <= 30) / count(DISTINCT message_id) FILTER (age <= 30) AS per_order_30d,
    sum(cost) FILTER (age <= 90) / count(DISTINCT message_id) FILTER (age <= 90) AS per_order_90d,
    sum(cost) FILTER (age <= 180) / count(DISTINCT message_id) FILTER (age <= 180) AS per_order_180d,
    sum(cost) / count(DISTINCT message_id) AS per_order_all
FROM (SELECT *, quantity * price AS cost, max(purchase_date) OVER () - purchase_date AS age FROM purchases)
WHERE message_id IS NOT NULL GROUP BY client_id
