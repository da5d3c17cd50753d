WITH cells AS (
    SELECT 'applicant_attributes' AS table_name, column_name, snapshot_date, cell
    FROM applicant_attributes
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (customer_id, customer_name, age, ssn, occupation))
    UNION ALL
    SELECT 'applicant_financials', column_name, snapshot_date, cell
    FROM applicant_financials
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        customer_id, annual_income, num_of_loan, type_of_loan, num_of_delayed_payment, changed_credit_limit,
        credit_mix, outstanding_debt, credit_history_age, payment_of_min_amount, amount_invested_monthly,
        payment_behaviour, monthly_balance
    ))
)
SELECT
    table_name, column_name, snapshot_date,
    count(*) FILTER (coalesce(cell, '') = '') AS n_empty,
    count(*) FILTER (regexp_full_match(cell, '[+-]?\d+')) AS n_integer,
    count(*) FILTER (regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) - n_integer AS n_decimal,
    count(*) - n_empty - n_integer - n_decimal AS n_text,
    CASE WHEN n_text > 0 OR n_empty = count(*) THEN 'text' WHEN n_decimal > 0 THEN 'decimal' ELSE 'integer' END
        AS inferred_type
FROM cells SEMI JOIN calendar USING (snapshot_date)
GROUP BY table_name, column_name, snapshot_date
