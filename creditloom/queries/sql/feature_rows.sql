-- The feature store with a row id, and with its 83 numeric features as one list.
SELECT
    row_number() OVER (ORDER BY f) AS feature_row,
    *,
    [age] || financial_numbers || fe_mean || fe_std || fe_latest
        || [has_clickstream, debt_to_income, emi_to_salary, loans_per_credit_year, num_credit_products] AS numbers
FROM gold_feature_store f
