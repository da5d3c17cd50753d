WITH cells AS (
    SELECT feature, label, round(number, 9) AS x FROM training_values WHERE period = 'train_test'
), baselines AS (
    SELECT feature, list(x ORDER BY x) AS xs, count(*) - 1 AS top FROM cells WHERE x IS NOT NULL GROUP BY feature
), deciles AS (
    SELECT feature, [
        xs[1 + i * top // 10] + i * top % 10 / 10 * (xs[1 + (i * top + 9) // 10] - xs[1 + i * top // 10])
        FOR i IN range(1, 10)
    ] AS edges
    FROM baselines
), shares AS (
    SELECT
        feature, bin_no, count(x) AS n_values,
        count(x) FILTER (label = 1 AND its_bin = bin_no) / nullif(count(x) FILTER (label = 1), 0) + 1e-6 AS bad,
        count(x) FILTER (label = 0 AND its_bin = bin_no) / nullif(count(x) FILTER (label = 0), 0) + 1e-6 AS good
    FROM (SELECT *, len([e FOR e IN edges IF e <= x]) AS its_bin FROM cells LEFT JOIN deciles USING (feature))
    CROSS JOIN range(10) AS bins(bin_no)
    GROUP BY ALL
)
SELECT feature, n_values, sum((bad - good) * ln(bad / good)) AS information_value FROM shares GROUP BY ALL
