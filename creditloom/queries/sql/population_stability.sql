SELECT
    model_id, snapshot_date,
    min(snapshot_date) OVER (PARTITION BY model_id) AS baseline_date,
    CAST(sum(n_scores) AS BIGINT) AS n_scores,
    sum((share - baseline_share) * ln((share + 1e-6) / (baseline_share + 1e-6))) AS psi
FROM score_histogram
GROUP BY model_id, snapshot_date
