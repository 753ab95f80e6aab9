SELECT event_revenue_currency, af_currency, count(*) AS eventos FROM event_json GROUP BY 1, 2
