SELECT column_name, category, count(*) AS n_rows
FROM (
    SELECT 'occupation' AS column_name, occupation AS category FROM applicant_attributes
    UNION ALL SELECT 'credit_mix', credit_mix FROM applicant_financials
    UNION ALL SELECT 'payment_of_min_amount', payment_of_min_amount FROM applicant_financials
    UNION ALL SELECT 'payment_behaviour', payment_behaviour FROM applicant_financials
)
GROUP BY ALL
