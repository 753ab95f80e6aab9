SELECT CAST(round((epoch_us(event_time) - epoch_us(time_local)) / 60000000.0, 0) AS BIGINT) AS diff_min,
       count(*) AS eventos
FROM event_json GROUP BY 1 ORDER BY eventos DESC, diff_min NULLS LAST
