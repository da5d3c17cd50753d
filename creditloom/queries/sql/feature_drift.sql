WITH cells AS (
    SELECT feature, if(year(snapshot_date) = 2023, NULL, snapshot_date) AS later_month, round(number, 9) AS x
    FROM feature_values WHERE NOT is_text
), baselines AS (
    SELECT feature, list(x ORDER BY x) AS xs, count(*) - 1 AS top
    FROM cells WHERE later_month IS NULL AND x IS NOT NULL GROUP BY feature
), deciles AS (
    SELECT feature, [
        xs[1 + i * top // 10] + i * top % 10 / 10 * (xs[1 + (i * top + 9) // 10] - xs[1 + i * top // 10])
        FOR i IN range(1, 10)
    ] AS edges
    FROM baselines
), shares AS (
    SELECT
        feature, later_month, bin_no, count(x) AS n_values, 1 - count(x) / count(*) AS null_share,
        count(x) FILTER (its_bin = bin_no) / nullif(count(x), 0) + 1e-6 AS share
    FROM (SELECT *, len([e FOR e IN edges IF e <= x]) AS its_bin FROM cells LEFT JOIN deciles USING (feature))
    CROSS JOIN range(10) AS bins(bin_no)
    GROUP BY ALL
)
SELECT
    c.feature, c.later_month AS snapshot_date, c.n_values, c.null_share,
    sum((c.share - b.share) * ln(c.share / b.share)) AS psi
FROM shares c JOIN shares b ON b.feature = c.feature AND b.bin_no = c.bin_no AND b.later_month IS NULL
WHERE c.later_month IS NOT NULL
GROUP BY ALL
