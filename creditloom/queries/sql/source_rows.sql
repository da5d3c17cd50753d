-- The columns that all four sources share.
SELECT 'loan_ledger' AS table_name, customer_id, snapshot_date, received_at FROM loan_ledger
UNION ALL SELECT 'applicant_attributes', customer_id, snapshot_date, received_at FROM applicant_attributes
UNION ALL SELECT 'applicant_financials', customer_id, snapshot_date, received_at FROM applicant_financials
UNION ALL SELECT 'clickstream', customer_id, snapshot_date, received_at FROM clickstream
