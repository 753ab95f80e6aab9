SELECT * FROM crm_invoices
WHERE order_id IN (SELECT order_id FROM crm_invoices WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
ORDER BY order_id
