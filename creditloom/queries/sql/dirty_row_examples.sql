WITH offenders AS (
    SELECT 'garbled_ssn' AS check_name, 3 AS wanted, received_at, customer_id, snapshot_date, ssn AS raw_value
    FROM applicant_attributes WHERE ssn = '#F%$D@*&8'
    UNION ALL
    SELECT 'income_underscore', 5, received_at, customer_id, snapshot_date, annual_income
    FROM applicant_financials WHERE contains(annual_income, '_')
)
SELECT check_name, CAST(row_number() OVER arrival AS INT) AS example_no, customer_id, snapshot_date, raw_value
FROM offenders
WINDOW arrival AS (PARTITION BY check_name ORDER BY received_at, customer_id, snapshot_date, raw_value)
QUALIFY example_no <= wanted
