SELECT
    CAST(date_trunc('month', loan_start_date) AS DATE) AS vintage, mob,
    count(*) AS n_rows, count(*) FILTER (dpd >= 30) AS n_bad, n_bad / n_rows AS bad_rate,
    sum(balance) AS total_balance, coalesce(sum(balance) FILTER (dpd >= 30), 0) AS bad_balance
FROM silver_loans
WHERE loan_start_date IS NOT NULL
GROUP BY vintage, mob
