-- The AUC comes from the sum of the defaults' mid-ranks.
WITH ranked AS (
    SELECT feature, period, label, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mid_rank
    FROM training_values
    WHERE number IS NOT NULL
    WINDOW by_value AS (PARTITION BY feature, period ORDER BY round(number, 9))
)
SELECT
    feature, period, count(label) AS n_values, count(*) FILTER (label = 1) AS n_defaults,
    (avg(mid_rank) FILTER (label = 1) - (n_defaults + 1) / 2) / nullif(n_values - n_defaults, 0) AS auc
FROM (SELECT feature, unnest(['train_test', 'oot']) AS period FROM numeric_feature_names)
LEFT JOIN ranked USING (feature, period)
GROUP BY feature, period
