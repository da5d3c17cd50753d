SELECT
    CAST(row_number() OVER (ORDER BY model_id, snapshot_date) AS INT) AS row_no,
    snapshot_date, model_id, cohort_application_month, n_labels_matured, auc, gini, actual_default_rate,
    avg_predicted_prob, n_scored_this_month, psi_vs_deployment, auc_drop, status
FROM model_monitoring
