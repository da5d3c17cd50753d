WITH mart_tables AS (
    SELECT unnest(['bronze', 'silver']) AS layer, table_name FROM source_names
    UNION ALL SELECT 'gold', unnest(['label_store', 'feature_store'])
), mart_rows AS (
    SELECT table_name, snapshot_date, customer_id FROM source_rows
    UNION ALL SELECT 'label_store', snapshot_date, customer_id FROM gold_label_store
    UNION ALL SELECT 'feature_store', snapshot_date, customer_id FROM gold_feature_store
)
SELECT layer, table_name, snapshot_date, count(r.table_name) AS n_rows, count(DISTINCT customer_id) AS n_customers
FROM mart_tables CROSS JOIN calendar LEFT JOIN mart_rows r USING (table_name, snapshot_date)
GROUP BY ALL
