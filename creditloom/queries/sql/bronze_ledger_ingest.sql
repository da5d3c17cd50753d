SELECT * FROM loan_ledger SEMI JOIN calendar USING (snapshot_date)
