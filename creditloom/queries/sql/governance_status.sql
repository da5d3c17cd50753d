SELECT
    p.model_id, snapshot_date, auc,
    lag(auc) OVER (PARTITION BY p.model_id ORDER BY snapshot_date) AS previous_auc,
    psi,
    CASE WHEN psi > 0.25 OR (auc < 0.85 AND previous_auc < 0.85) THEN 'retrain'
         WHEN psi > 0.10 OR auc < 0.85 THEN 'watch'
         ELSE 'ok' END AS status
FROM population_stability p
LEFT JOIN roc_auc r ON r.model_id = p.model_id AND cohort = strftime(snapshot_date - INTERVAL 6 MONTH, '%Y-%m-%d')
