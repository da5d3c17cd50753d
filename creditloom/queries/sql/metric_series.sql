WITH points AS (
    SELECT *, row_number() OVER by_month AS point_no, first(auc_oot_at_training) OVER by_month AS first_auc
    FROM model_monitoring
    WINDOW by_month AS (PARTITION BY model_id ORDER BY snapshot_date)
)
SELECT
    model_id, snapshot_date, unnest(['auc', 'psi']) AS metric, CAST(point_no AS INT) AS point_no,
    unnest([auc, psi_vs_deployment]) AS metric_value,
    unnest([first_auc, NULL]) AS reference_value,
    unnest([85e-2, 10e-2]) AS watch_limit,
    unnest([85e-2, 25e-2]) AS retrain_limit
FROM points
