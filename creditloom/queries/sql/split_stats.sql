WITH strata AS (
    SELECT period, label, count(*) AS n, (2 * count(*) + 5) // 10 AS n_test FROM training_rows GROUP BY ALL
), sizes AS (
    SELECT *, coalesce(CASE split WHEN 'train' THEN n - n_test WHEN 'test' THEN n_test ELSE n END, 0) AS size
    FROM (VALUES
        ('train', 'train_test', DATE '2023-07-01', DATE '2024-06-30'),
        ('test', 'train_test', DATE '2023-07-01', DATE '2024-06-30'),
        ('oot', 'oot', DATE '2024-07-01', DATE '2024-08-31')
    ) AS splits(split, period, window_start, window_end)
    LEFT JOIN strata USING (period)
)
SELECT
    split, window_start, window_end,
    CAST(sum(size) AS BIGINT) AS n_rows,
    CAST(sum(if(label = 1, size, 0)) AS BIGINT) AS n_defaults,
    round(100 * n_defaults / nullif(n_rows, 0)) / 100 AS label_rate
FROM sizes
GROUP BY split, window_start, window_end
