WITH filled AS (
    SELECT
        loan_id, customer_id, loan_start_date,
        coalesce(tenure, 0) AS tenure,
        coalesce(installment_num, 0) AS installment_num,
        if(isfinite(loan_amt), loan_amt, 0) AS loan_amt,
        if(isfinite(due_amt), due_amt, 0) AS due_amt,
        if(isfinite(paid_amt), paid_amt, 0) AS paid_amt,
        if(isfinite(overdue_amt), overdue_amt, 0) AS overdue_amt,
        if(isfinite(balance), balance, 0) AS balance,
        snapshot_date
    FROM bronze_ledger_ingest
)
SELECT
    *,
    installment_num AS mob,
    coalesce(TRY_CAST(ceil(overdue_amt / nullif(due_amt, 0)) AS INT), 0) AS installments_missed,
    CASE WHEN installments_missed > 0
        THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date,
    CAST(if(overdue_amt > 0, snapshot_date - first_missed_date, 0) AS INT) AS dpd
FROM filled
