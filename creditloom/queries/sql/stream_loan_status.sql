SELECT
    loan_id, count(*) AS n_rows, latest_date,
    max(dpd) FILTER (snapshot_date = latest_date) AS current_dpd,
    max(dpd) AS worst_dpd,
    min(snapshot_date) FILTER (dpd >= 30) AS first_bad_date
FROM (SELECT *, max(snapshot_date) OVER (PARTITION BY loan_id) AS latest_date FROM silver_loans)
WHERE loan_id IS NOT NULL
GROUP BY ALL
