WITH later_months AS (
    SELECT DISTINCT snapshot_date FROM gold_feature_store WHERE year(snapshot_date) = 2024
), shares AS (
    SELECT
        feature, word, m.snapshot_date,
        count(*) FILTER (v.snapshot_date = m.snapshot_date) AS n_now,
        count(*) FILTER (year(v.snapshot_date) = 2023) AS n_then,
        n_now / sum(n_now) OVER one_month AS share,
        n_then / nullif(sum(n_then) OVER one_month, 0) AS baseline_share
    FROM feature_values v CROSS JOIN later_months m
    WHERE is_text
    GROUP BY feature, word, m.snapshot_date
    WINDOW one_month AS (PARTITION BY feature, m.snapshot_date)
)
SELECT
    feature, snapshot_date, CAST(sum(n_now) AS BIGINT) AS n_rows,
    sum(share * CAST(baseline_share = 0 AS INT)) AS unseen_share,
    sum((share - baseline_share) * ln((share + 1e-6) / (baseline_share + 1e-6))) AS psi
FROM shares
GROUP BY ALL
