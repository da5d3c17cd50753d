SELECT
    model_id, snapshot_date, n_scores, avg_score, psi,
    CASE WHEN psi > 0.25 THEN 'retrain' WHEN psi > 0.10 THEN 'watch' ELSE 'ok' END AS alert
FROM population_stability JOIN score_volume USING (model_id, snapshot_date)
