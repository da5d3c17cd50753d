SELECT loan_id, customer_id, loan_start_date, snapshot_date, dpd, if(dpd >= 30, 1, 0) AS dpd_flag
FROM silver_loans
WHERE installment_num = 10 AND loan_start_date < DATE '2024-01-01'
