SELECT feature, place
FROM unnest(
    ['age', 'annual_income', 'monthly_inhand_salary', 'num_bank_accounts', 'num_credit_card', 'interest_rate',
     'num_of_loan', 'delay_from_due_date', 'num_of_delayed_payment', 'changed_credit_limit',
     'num_credit_inquiries', 'outstanding_debt', 'credit_utilization_ratio', 'total_emi_per_month',
     'amount_invested_monthly', 'monthly_balance', 'credit_history_months', 'num_loan_types']
    || ['fe_' || n || '_mean' FOR n IN range(1, 21)]
    || ['fe_' || n || '_std' FOR n IN range(1, 21)]
    || ['fe_' || n || '_latest' FOR n IN range(1, 21)]
    || ['has_clickstream', 'debt_to_income', 'emi_to_salary', 'loans_per_credit_year', 'num_credit_products']
) WITH ORDINALITY AS names(feature, place)
