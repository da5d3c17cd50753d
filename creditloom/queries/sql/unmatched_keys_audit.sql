SELECT
    customer_id, application_date,
    bool_or(table_name = 'applicant_attributes') AS in_attributes,
    bool_or(table_name = 'applicant_financials') AS in_financials,
    bool_or(table_name = 'labels') AS in_labels
FROM (
    SELECT 'labels' AS table_name, customer_id, application_date FROM labelled_applications
    UNION ALL
    SELECT table_name, customer_id, snapshot_date FROM source_rows SEMI JOIN calendar USING (snapshot_date)
    WHERE table_name LIKE 'applicant%'
)
WHERE customer_id IS NOT NULL
GROUP BY ALL
HAVING NOT in_attributes OR NOT in_financials
