WITH baselines AS (
    SELECT model_id, model_name, snapshot_date AS baseline_date, list_sort(list(score)) AS xs, count(*) - 1 AS top
    FROM logged_scores
    GROUP BY model_id, model_name, snapshot_date
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY model_id, model_name)
), deciles AS (
    SELECT model_id, model_name, baseline_date, [
        xs[1 + i * top // 10] + i * top % 10 / 10 * (xs[1 + (i * top + 9) // 10] - xs[1 + i * top // 10])
        FOR i IN range(1, 10)
    ] AS edges
    FROM baselines
), shares AS (
    SELECT
        model_id, model_name, snapshot_date, baseline_date, bin_no, count(*) AS n_scores,
        count(*) FILTER (len([e FOR e IN edges IF e <= score]) = bin_no) / count(*) + 1e-6 AS share
    FROM logged_scores JOIN deciles USING (model_id, model_name) CROSS JOIN range(10) AS bins(bin_no)
    GROUP BY model_id, model_name, snapshot_date, baseline_date, bin_no
)
SELECT
    model_id, c.snapshot_date, c.baseline_date, c.n_scores, model_name,
    sum((c.share - b.share) * ln(c.share / b.share)) AS psi
FROM shares c JOIN shares b USING (model_id, model_name, bin_no)
WHERE b.snapshot_date = c.baseline_date
GROUP BY ALL
