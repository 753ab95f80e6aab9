SELECT order_id, count(*) AS linhas FROM crm_invoices GROUP BY order_id HAVING count(*) > 1 ORDER BY order_id
