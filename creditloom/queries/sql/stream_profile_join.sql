SELECT
    customer_id, snapshot_date, age, occupation,
    debt_to_income, emi_to_salary, loans_per_credit_year, num_credit_products
FROM gold_feature_store SEMI JOIN silver_financials USING (customer_id, snapshot_date)
