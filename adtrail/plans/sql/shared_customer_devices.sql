SELECT d.customer_user_id, d.dispositivos,
       (SELECT count(*) FROM order_events e WHERE e.customer_user_id = d.customer_user_id) AS pedidos
FROM (SELECT customer_user_id, count(DISTINCT user_id) AS dispositivos
      FROM (SELECT customer_user_id, user_id FROM app_installs UNION ALL SELECT customer_user_id, user_id FROM order_events)
      WHERE customer_user_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT user_id) >= 2) d
