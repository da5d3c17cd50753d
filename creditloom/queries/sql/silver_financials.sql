SELECT
    customer_id,
    CASE WHEN annual_income > 0 AND annual_income <= 300000 THEN annual_income END AS annual_income,
    monthly_inhand_salary,
    CASE WHEN num_bank_accounts BETWEEN 0 AND 20 THEN num_bank_accounts END AS num_bank_accounts,
    CASE WHEN num_credit_card BETWEEN 0 AND 20 THEN num_credit_card END AS num_credit_card,
    CASE WHEN interest_rate BETWEEN 1 AND 40 THEN interest_rate END AS interest_rate,
    CASE WHEN num_of_loan BETWEEN 0 AND 20 THEN CAST(trunc(num_of_loan) AS INT) END AS num_of_loan,
    delay_from_due_date,
    CASE WHEN num_of_delayed_payment BETWEEN 0 AND 50
        THEN CAST(trunc(num_of_delayed_payment) AS INT) END AS num_of_delayed_payment,
    changed_credit_limit,
    num_credit_inquiries,
    nullif(credit_mix, '_') AS credit_mix,
    outstanding_debt,
    credit_utilization_ratio,
    payment_of_min_amount,
    total_emi_per_month,
    amount_invested_monthly,
    nullif(payment_behaviour, '!@9#%8') AS payment_behaviour,
    CASE WHEN monthly_balance BETWEEN -100000 AND 100000 THEN monthly_balance END AS monthly_balance,
    CASE WHEN credit_history_age IS NOT NULL THEN TRY(
        coalesce(TRY(12 * CAST(regexp_extract(credit_history_age, '(\d+) Year', 1) AS INT)), 0)
        + coalesce(TRY_CAST(regexp_extract(credit_history_age, '(\d+) Month', 1) AS INT), 0)
    ) END AS credit_history_months,
    CAST(coalesce(len(string_split(type_of_loan, ',')), 0) AS INT) AS num_loan_types,
    snapshot_date
FROM parsed_financials SEMI JOIN calendar USING (snapshot_date)
