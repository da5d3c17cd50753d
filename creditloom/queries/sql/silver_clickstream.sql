SELECT * EXCLUDE (received_at) FROM clickstream SEMI JOIN calendar USING (snapshot_date)
