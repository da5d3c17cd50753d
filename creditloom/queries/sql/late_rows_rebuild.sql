WITH states AS (
    SELECT * FROM (VALUES ('before', TIMESTAMP '2025-01-01'), ('after', TIMESTAMP 'infinity')) AS s(state, cutoff)
), labels AS (
    SELECT state, snapshot_date, CASE
        WHEN isfinite(overdue_amt) AND isfinite(due_amt) AND overdue_amt > 0 AND due_amt > 0
            THEN if(overdue_amt / due_amt > 1 OR month(snapshot_date) <> 3, 1, 0)
        ELSE 0 END AS measure
    FROM states JOIN bronze_ledger_ingest ON received_at < cutoff
    WHERE installment_num = 6
), features AS (
    SELECT state, a.snapshot_date, (
        SELECT avg(fe_1) FROM clickstream c SEMI JOIN calendar USING (snapshot_date)
        WHERE c.customer_id = a.customer_id AND c.snapshot_date <= a.snapshot_date AND c.received_at < cutoff
    ) AS measure
    FROM states
    JOIN bronze_attributes_ingest a ON a.received_at < cutoff
    LEFT JOIN applicant_financials f
        ON f.customer_id = a.customer_id AND f.snapshot_date = a.snapshot_date AND f.received_at < cutoff
), gold AS (
    SELECT 'label_store' AS table_name, * FROM labels UNION ALL SELECT 'feature_store', * FROM features
), stale AS (
    SELECT DISTINCT if(r.table_name = 'loan_ledger', 'label_store', 'feature_store') AS table_name, c.snapshot_date
    FROM (SELECT * FROM source_rows SEMI JOIN calendar USING (snapshot_date)) r
    JOIN calendar c
        ON c.snapshot_date = r.snapshot_date OR (r.table_name = 'clickstream' AND c.snapshot_date > r.snapshot_date)
    WHERE received_at >= TIMESTAMP '2025-01-01'
)
SELECT
    table_name, snapshot_date, stale.table_name IS NOT NULL AS rebuilt,
    count(*) FILTER (state = 'before') AS rows_before,
    count(*) FILTER (state = 'after') AS rows_after,
    avg(measure) FILTER (state = 'before') AS mean_before,
    avg(measure) FILTER (state = 'after') AS mean_after
FROM (SELECT unnest(['label_store', 'feature_store']) AS table_name, snapshot_date FROM calendar)
LEFT JOIN stale USING (table_name, snapshot_date)
LEFT JOIN gold USING (table_name, snapshot_date)
GROUP BY ALL
