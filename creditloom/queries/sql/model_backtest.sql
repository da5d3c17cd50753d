-- The AUC comes from the sum of the defaults' mid-ranks.
WITH ranked AS (
    SELECT
        model_name, label_snapshot_date, label, score,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM model_scores s
    JOIN labelled_applications l ON l.customer_id = s.customer_id AND application_date = snapshot_date
    WINDOW by_score AS (PARTITION BY model_name, snapshot_date ORDER BY score)
), measured AS (
    SELECT
        model_name, label_snapshot_date AS snapshot_date,
        count(*) AS n_labels, avg(label) AS actual_default_rate, avg(score) AS avg_predicted_prob,
        (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
            / nullif(sum(label) * sum(1 - label), 0) AS auc
    FROM ranked
    GROUP BY ALL
)
SELECT *, if(auc IS NULL, NULL, CAST(rank() OVER by_auc AS INT)) AS auc_rank
FROM measured
WINDOW by_auc AS (PARTITION BY snapshot_date ORDER BY round(auc, 13) DESC)
