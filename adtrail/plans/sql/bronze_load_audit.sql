SELECT 'install_brz' AS "table", count(*) AS rows_read, count(*) AS rows_stored FROM app_installs
UNION ALL SELECT 'event_brz', count(*), count(*) FROM order_events
UNION ALL SELECT 'faturadas_brz', count(*), count(*) FROM crm_invoices
