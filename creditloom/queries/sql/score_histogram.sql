WITH baselines AS (
    SELECT model_id, list(score ORDER BY score) AS xs, count(*) - 1 AS top
    FROM logged_scores
    GROUP BY model_id, snapshot_date
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY model_id)
), deciles AS (
    SELECT model_id, [
        xs[1 + i * top // 10] + i * top % 10 / 10 * (xs[1 + (i * top + 9) // 10] - xs[1 + i * top // 10])
        FOR i IN range(1, 10)
    ] AS edges
    FROM baselines
), counted AS (
    SELECT
        model_id, snapshot_date, edges, bin_no, count(*) AS n_month,
        count(*) FILTER (len([e FOR e IN edges IF e <= score]) = bin_no) AS n_scores
    FROM logged_scores JOIN deciles USING (model_id) CROSS JOIN range(10) AS bins(bin_no)
    GROUP BY model_id, snapshot_date, edges, bin_no
)
SELECT
    model_id, snapshot_date, CAST(bin_no AS INT) AS bin_no,
    edges[bin_no] AS lower_edge, edges[bin_no + 1] AS upper_edge, n_scores, n_scores / n_month AS share,
    first(n_scores / n_month) OVER (PARTITION BY model_id, bin_no ORDER BY snapshot_date) AS baseline_share
FROM counted
