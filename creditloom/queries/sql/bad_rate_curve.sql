SELECT mob, count(*) AS n_rows, count(*) FILTER (dpd >= 30) AS n_bad, n_bad / n_rows AS bad_rate
FROM silver_loans
WHERE loan_start_date < DATE '2024-01-01'
GROUP BY mob
