SELECT table_name, snapshot_date, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers
FROM source_rows SEMI JOIN calendar USING (snapshot_date)
GROUP BY ALL
