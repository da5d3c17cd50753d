-- The AUC comes from the sum of the defaults' mid-ranks.
WITH ranked AS (
    SELECT model_id, cohort, label, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM (SELECT *, unnest([CAST(snapshot_date AS VARCHAR), 'all']) AS cohort FROM scored_labels)
    WINDOW by_score AS (PARTITION BY model_id, cohort ORDER BY score)
)
SELECT
    model_id, cohort, count(*) AS n_pairs, count(*) FILTER (label = 1) AS n_defaults,
    (sum(mid_rank * label) - n_defaults * (n_defaults + 1) / 2) / nullif(n_defaults * (n_pairs - n_defaults), 0) AS auc,
    2 * auc - 1 AS gini
FROM ranked
GROUP BY model_id, cohort
