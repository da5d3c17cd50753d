SELECT
    c.column_id, c.model_name, feature, category,
    feature IN (SELECT feature FROM numeric_feature_names)
        OR feature IN ('occupation', 'credit_mix', 'payment_of_min_amount', 'payment_behaviour') AS in_store,
    count(x) AS n_rows,
    count(*) FILTER (was_filled) AS n_filled,
    avg(x) AS mean_input,
    (avg(x) - center) / if(spread = 0, 1, spread) AS shift
FROM model_columns c
JOIN model_bank USING (model_name)
LEFT JOIN model_inputs i ON i.column_id = c.column_id AND snapshot_date >= train_date
GROUP BY c.column_id, c.model_name, feature, category, center, spread
