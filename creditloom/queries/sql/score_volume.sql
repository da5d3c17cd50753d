SELECT
    model_id, snapshot_date, count(*) AS n_scored, avg(score) AS avg_score,
    first(snapshot_date) OVER by_month AS baseline_date, first(avg(score)) OVER by_month AS baseline_avg_score
FROM logged_scores
GROUP BY model_id, snapshot_date
WINDOW by_month AS (PARTITION BY model_id ORDER BY snapshot_date)
