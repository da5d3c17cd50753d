SELECT *
FROM loan_ledger
WHERE loan_id IS NOT NULL AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loan_id, snapshot_date
    ORDER BY received_at DESC, overdue_amt DESC, customer_id DESC, loan_start_date DESC, tenure DESC,
             installment_num DESC, loan_amt DESC, due_amt DESC, paid_amt DESC, balance DESC
) = 1
