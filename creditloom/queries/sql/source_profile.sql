SELECT
    table_name,
    count(r.table_name) AS n_rows,
    CAST((SELECT count(*) FROM information_schema.columns c WHERE c.table_name = n.table_name) AS INT) AS n_columns,
    count(DISTINCT customer_id) AS n_customers
FROM source_names n LEFT JOIN source_rows r USING (table_name)
GROUP BY table_name
