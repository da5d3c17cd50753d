SELECT
    model_id, band, count(*) AS n_pairs, avg(score) AS avg_score, avg(label) AS default_rate,
    sum(count(*)) OVER approved / sum(count(*)) OVER (PARTITION BY model_id) AS approval_rate,
    sum(sum(label)) OVER approved / sum(count(*)) OVER approved AS approved_default_rate
FROM (SELECT *, CAST(len([i FOR i IN range(1, 10) IF i / 10 <= score]) AS INT) AS band FROM scored_labels)
GROUP BY model_id, band
WINDOW approved AS (PARTITION BY model_id ORDER BY band)
