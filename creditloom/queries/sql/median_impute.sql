SELECT loan_id, customer_id, label_snapshot_date, label, period, list(filled ORDER BY place) AS features
FROM training_values
GROUP BY training_row, loan_id, customer_id, label_snapshot_date, label, period
