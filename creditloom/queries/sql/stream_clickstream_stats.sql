SELECT customer_id, n_history AS n_rows, snapshot_date AS latest_date, fe_mean, fe_std, fe_latest
FROM clickstream_monthly_history
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customer_id)
