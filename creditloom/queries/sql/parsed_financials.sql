-- Raw financials in which every number held as text or as a double is finite or null.
WITH parsed AS (
    SELECT
        * EXCLUDE (annual_income, num_of_loan, num_of_delayed_payment, changed_credit_limit,
                   outstanding_debt, amount_invested_monthly, monthly_balance),
        TRY_CAST(regexp_extract(
            replace(COLUMNS('^(annual_income|num_of_.*|changed_.*|outstanding_debt|amount_.*|monthly_balance)$'),
                    '_', ''),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS "\1"
    FROM applicant_financials
)
SELECT * REPLACE (
    if(isfinite(annual_income), annual_income, NULL) AS annual_income,
    if(isfinite(monthly_inhand_salary), monthly_inhand_salary, NULL) AS monthly_inhand_salary,
    if(isfinite(num_of_loan), num_of_loan, NULL) AS num_of_loan,
    if(isfinite(num_of_delayed_payment), num_of_delayed_payment, NULL) AS num_of_delayed_payment,
    if(isfinite(changed_credit_limit), changed_credit_limit, NULL) AS changed_credit_limit,
    if(isfinite(outstanding_debt), outstanding_debt, NULL) AS outstanding_debt,
    if(isfinite(credit_utilization_ratio), credit_utilization_ratio, NULL) AS credit_utilization_ratio,
    if(isfinite(total_emi_per_month), total_emi_per_month, NULL) AS total_emi_per_month,
    if(isfinite(amount_invested_monthly), amount_invested_monthly, NULL) AS amount_invested_monthly,
    if(isfinite(monthly_balance), monthly_balance, NULL) AS monthly_balance
)
FROM parsed
