WITH checks AS (
    SELECT 'applicant_attributes' AS table_name, count(*) AS n_rows, unnest([
        ('age', 'underscore', count(*) FILTER (contains(age, '_'))),
        ('age', 'out_of_range', count(*) FILTER (years NOT BETWEEN 18 AND 100)),
        ('ssn', 'placeholder', count(*) FILTER (ssn = '#F%$D@*&8')),
        ('occupation', 'placeholder', count(*) FILTER (occupation = '_______'))
    ]) AS finding
    FROM parsed_attributes
    UNION ALL
    SELECT 'applicant_financials', count(*), unnest([
        ('annual_income', 'underscore', count(*) FILTER (contains(annual_income, '_'))),
        ('num_of_loan', 'underscore', count(*) FILTER (contains(num_of_loan, '_'))),
        ('num_of_delayed_payment', 'underscore', count(*) FILTER (contains(num_of_delayed_payment, '_'))),
        ('changed_credit_limit', 'underscore', count(*) FILTER (contains(changed_credit_limit, '_'))),
        ('outstanding_debt', 'underscore', count(*) FILTER (contains(outstanding_debt, '_'))),
        ('amount_invested_monthly', 'underscore', count(*) FILTER (contains(amount_invested_monthly, '_'))),
        ('monthly_balance', 'underscore', count(*) FILTER (contains(monthly_balance, '_'))),
        ('credit_mix', 'placeholder', count(*) FILTER (credit_mix = '_')),
        ('payment_behaviour', 'placeholder', count(*) FILTER (payment_behaviour = '!@9#%8'))
    ])
    FROM applicant_financials
    UNION ALL
    SELECT 'applicant_financials', count(*), unnest([
        ('annual_income', 'out_of_range', count(*) FILTER (annual_income <= 0 OR annual_income > 300000)),
        ('num_bank_accounts', 'out_of_range', count(*) FILTER (num_bank_accounts NOT BETWEEN 0 AND 20)),
        ('num_credit_card', 'out_of_range', count(*) FILTER (num_credit_card NOT BETWEEN 0 AND 20)),
        ('interest_rate', 'out_of_range', count(*) FILTER (interest_rate NOT BETWEEN 1 AND 40)),
        ('num_of_loan', 'out_of_range', count(*) FILTER (num_of_loan NOT BETWEEN 0 AND 20)),
        ('num_of_delayed_payment', 'out_of_range', count(*) FILTER (num_of_delayed_payment NOT BETWEEN 0 AND 50)),
        ('monthly_balance', 'out_of_range', count(*) FILTER (abs(monthly_balance) > 100000))
    ])
    FROM parsed_financials
)
SELECT table_name, finding[1] AS column_name, finding[2] AS issue, finding[3] AS n_dirty, n_rows FROM checks
