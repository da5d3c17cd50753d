SELECT unnest(['loan_ledger', 'applicant_attributes', 'applicant_financials', 'clickstream']) AS table_name
