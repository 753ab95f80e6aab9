SELECT * FROM event_json
