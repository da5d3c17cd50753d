WITH raw AS (
    SELECT snapshot_date, count(*) AS n_rows, count(COLUMNS(['age', 'occupation']))
    FROM applicant_attributes GROUP BY snapshot_date
    UNION ALL BY NAME
    SELECT snapshot_date, count(*) AS n_rows, count(COLUMNS([
        'annual_income', 'num_bank_accounts', 'num_credit_card', 'interest_rate', 'num_of_loan',
        'num_of_delayed_payment', 'changed_credit_limit', 'outstanding_debt', 'amount_invested_monthly',
        'monthly_balance', 'credit_mix', 'payment_behaviour'
    ]))
    FROM applicant_financials GROUP BY snapshot_date
), cleaned AS (
    SELECT snapshot_date, count(COLUMNS(* EXCLUDE (snapshot_date))) FROM silver_attributes GROUP BY snapshot_date
    UNION ALL BY NAME
    SELECT snapshot_date, count(COLUMNS(* EXCLUDE (snapshot_date))) FROM silver_financials GROUP BY snapshot_date
)
SELECT
    column_name, snapshot_date,
    n_rows - n_present AS n_missing, n_present - n_kept AS n_nulled, n_kept, n_nulled / n_rows AS nulled_share
FROM (UNPIVOT raw ON COLUMNS(* EXCLUDE (snapshot_date, n_rows)) INTO NAME column_name VALUE n_present)
JOIN (UNPIVOT cleaned ON COLUMNS(* EXCLUDE (snapshot_date)) INTO NAME column_name VALUE n_kept)
    USING (column_name, snapshot_date)
