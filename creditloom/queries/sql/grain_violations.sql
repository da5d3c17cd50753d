WITH versions AS (
    SELECT 'loan_ledger' AS table_name, loan_id AS entity_id, snapshot_date, n
    FROM (SELECT * EXCLUDE (received_at), count(*) AS n FROM loan_ledger GROUP BY ALL)
    UNION ALL SELECT 'applicant_attributes', customer_id, snapshot_date, n
    FROM (SELECT * EXCLUDE (received_at), count(*) AS n FROM applicant_attributes GROUP BY ALL)
    UNION ALL SELECT 'applicant_financials', customer_id, snapshot_date, n
    FROM (SELECT * EXCLUDE (received_at), count(*) AS n FROM applicant_financials GROUP BY ALL)
    UNION ALL SELECT 'clickstream', customer_id, snapshot_date, n
    FROM (SELECT * EXCLUDE (received_at), count(*) AS n FROM clickstream GROUP BY ALL)
)
SELECT table_name, entity_id, snapshot_date, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM versions SEMI JOIN calendar USING (snapshot_date)
WHERE entity_id IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
