WITH levels AS (
    SELECT loan_id, snapshot_date, greatest(0, least(4, max(installments_missed))) AS arrears
    FROM silver_loans GROUP BY ALL
)
SELECT
    a.snapshot_date, a.arrears AS from_level, b.arrears AS to_level, count(*) AS n_loans,
    count(*) / sum(count(*)) OVER (PARTITION BY a.snapshot_date, a.arrears) AS roll_rate
FROM levels a JOIN levels b ON b.loan_id = a.loan_id AND b.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
GROUP BY a.snapshot_date, a.arrears, b.arrears
