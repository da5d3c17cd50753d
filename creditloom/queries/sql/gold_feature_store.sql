SELECT
    customer_id, snapshot_date, age, occupation, credit_mix, payment_of_min_amount, payment_behaviour,
    CAST([
        annual_income, monthly_inhand_salary, num_bank_accounts, num_credit_card, interest_rate, num_of_loan,
        delay_from_due_date, num_of_delayed_payment, changed_credit_limit, num_credit_inquiries,
        outstanding_debt, credit_utilization_ratio, total_emi_per_month, amount_invested_monthly,
        monthly_balance, credit_history_months, num_loan_types
    ] AS DOUBLE[]) AS financial_numbers,
    list_resize(coalesce(b.fe_mean, []), 20) AS fe_mean,
    list_resize(coalesce(b.fe_std, []), 20) AS fe_std,
    list_resize(coalesce(b.fe_latest, []), 20) AS fe_latest,
    if(b.fe_mean[1] IS NULL, 0, 1) AS has_clickstream,
    CASE WHEN annual_income > 0 THEN outstanding_debt / annual_income END AS debt_to_income,
    CASE WHEN monthly_inhand_salary > 0 THEN total_emi_per_month / monthly_inhand_salary END AS emi_to_salary,
    num_of_loan / greatest(coalesce(credit_history_months, 0) / 12, 0.5) AS loans_per_credit_year,
    num_bank_accounts + num_credit_card + num_of_loan AS num_credit_products
FROM silver_attributes
LEFT JOIN silver_financials USING (customer_id, snapshot_date)
LEFT JOIN behaviour_as_of b USING (customer_id, snapshot_date)
