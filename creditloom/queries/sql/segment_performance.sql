-- The AUC comes from the sum of the defaults' mid-ranks.
WITH ranked AS (
    SELECT model_id, occupation, label, score, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scored_labels
    LEFT JOIN (SELECT customer_id, snapshot_date, min(occupation) AS occupation FROM silver_attributes GROUP BY ALL)
        USING (customer_id, snapshot_date)
    WINDOW by_score AS (PARTITION BY model_id, occupation ORDER BY score)
)
SELECT
    model_id, occupation, count(*) AS n_pairs, avg(label) AS default_rate, avg(score) AS avg_score,
    (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc
FROM ranked
GROUP BY ALL
