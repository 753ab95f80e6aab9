SELECT * FROM event_quarantine
