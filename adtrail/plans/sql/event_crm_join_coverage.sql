SELECT count(*) AS joined_rows, count(DISTINCT CASE WHEN f.order_id IS NOT NULL THEN e.rid END) AS matched_events,
       count(DISTINCT e.rid) AS events
FROM (SELECT row_number() OVER () AS rid, json_extract_string(_object, '$.af_order_id') AS k
      FROM event_checked WHERE reason IS DISTINCT FROM 'payload') e
LEFT JOIN crm_invoices f ON f.order_id = e.k
