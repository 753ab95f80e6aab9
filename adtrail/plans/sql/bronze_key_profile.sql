SELECT 'app_installs' AS "table", m AS measure, v AS value FROM (SELECT count(*) AS linhas, count(DISTINCT user_id) AS usuarios,
    count(DISTINCT site_id) AS sites FROM app_installs) UNPIVOT (v FOR m IN (linhas, usuarios, sites))
UNION ALL
SELECT 'crm_invoices', m, v FROM (SELECT count(*) AS linhas, count(DISTINCT order_id) AS pedidos,
    count(DISTINCT user_id) AS usuarios FROM crm_invoices) UNPIVOT (v FOR m IN (linhas, pedidos, usuarios))
UNION ALL
SELECT 'order_events', m, v FROM (SELECT count(*) AS linhas, count(DISTINCT user_id) AS usuarios,
    count(DISTINCT customer_user_id) AS clientes, count(DISTINCT site_id) AS sites,
    count(DISTINCT CASE WHEN reason IS DISTINCT FROM 'payload' THEN json_extract_string(_object, '$.af_order_id') END) AS af_order_id
    FROM event_checked) UNPIVOT (v FOR m IN (linhas, usuarios, clientes, sites, af_order_id))
