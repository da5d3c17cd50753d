WITH baselines AS (
    SELECT model_id, snapshot_date AS baseline_date, list_sort(list(model_predictions)) AS xs, count(*) - 1 AS top
    FROM shadow_scoring
    GROUP BY model_id, snapshot_date
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY model_id)
), deciles AS (
    SELECT model_id, baseline_date, [
        xs[1 + i * top // 10] + i * top % 10 / 10 * (xs[1 + (i * top + 9) // 10] - xs[1 + i * top // 10])
        FOR i IN range(1, 10)
    ] AS edges
    FROM baselines
), shares AS (
    SELECT
        model_id, snapshot_date, model_name, baseline_date, bin_no,
        count(*) AS n_scored, round(avg(model_predictions), 13) AS mean_score,
        count(*) FILTER (len([e FOR e IN edges IF e <= model_predictions]) = bin_no) / count(*) + 1e-6 AS share
    FROM shadow_scoring JOIN deciles USING (model_id) CROSS JOIN range(10) AS bins(bin_no)
    GROUP BY model_id, snapshot_date, model_name, baseline_date, bin_no
), drift AS (
    SELECT
        c.model_id, c.snapshot_date, c.model_name, c.n_scored, min(c.mean_score) AS mean_score,
        sum((c.share - b.share) * ln(c.share / b.share)) AS psi
    FROM shares c JOIN shares b ON b.model_id = c.model_id AND b.bin_no = c.bin_no AND b.snapshot_date = c.baseline_date
    GROUP BY ALL
)
SELECT
    model_id, snapshot_date, model_name,
    CAST(snapshot_date - INTERVAL 6 MONTH AS DATE) AS cohort_application_month,
    coalesce(n_labels, 0) AS n_labels_matured,
    auc, round(2 * auc - 1, 4) AS gini, actual_default_rate, avg_predicted_prob,
    n_scored AS n_scored_this_month, mean_score AS avg_score_this_month,
    round(psi, 4) AS psi_vs_deployment,
    round(auc_oot, 4) AS auc_oot_at_training,
    round(auc_oot - auc, 4) AS auc_drop,
    CASE WHEN psi > 0.25 OR (auc < 0.85 AND lag(auc) OVER by_month < 0.85) THEN 'retrain'
         WHEN psi > 0.10 OR auc < 0.85 THEN 'watch'
         ELSE 'ok' END AS status
FROM drift JOIN model_bank USING (model_name) LEFT JOIN model_backtest USING (model_name, snapshot_date)
WINDOW by_month AS (PARTITION BY model_id ORDER BY snapshot_date)
