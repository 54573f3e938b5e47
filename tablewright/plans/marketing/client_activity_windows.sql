SELECT
    client_id,
    count(DISTINCT message_id) FILTER (age <= 30) AS purchases_30d,
    sum(if(age <= 30, quantity, 0))::bigint AS items_30d,
    sum(if(age <= 30, quantity * price, 0)) AS cost_30d,
    count(DISTINCT message_id) FILTER (age <= 60) AS purchases_60d,
    sum(if(age <= 60, quantity, 0))::bigint AS items_60d,
    sum(if(age <= 60, quantity * price, 0)) AS cost_60d,
    count(DISTINCT message_id) FILTER (age <= 90) AS purchases_90d,
    sum(if(age <= 90, quantity, 0))::bigint AS items_90d,
    sum(if(age <= 90, quantity * price, 0)) AS cost_90d,
    count(DISTINCT message_id) FILTER (age <= 180) AS purchases_180d,
    sum(if(age <= 180, quantity, 0))::bigint AS items_180d,
    sum(if(age <= 180, quantity * price, 0)) AS cost_180d,
    count(DISTINCT message_id) FILTER (age <= 360) AS purchases_360d,
    sum(if(age <= 360, quantity, 0))::bigint AS items_360d,
    sum(if(age <= 360, quantity * price, 0)) AS cost_360d,
    count(DISTINCT message_id) AS purchases_all,
    sum(quantity)::bigint AS items_all,
    sum(quantity * price) AS cost_all
FROM (SELECT *, max(purchase_date) OVER () - purchase_date AS age FROM purchases)
GROUP BY client_id
