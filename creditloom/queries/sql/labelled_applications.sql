-- Labels under the month of their application.
SELECT
    loan_id, customer_id, label, snapshot_date AS label_snapshot_date,
    CAST(snapshot_date - INTERVAL 6 MONTH AS DATE) AS application_date
FROM gold_label_store
