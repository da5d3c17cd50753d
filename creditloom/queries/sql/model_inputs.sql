-- Every model input for every feature row, raw (x) and scaled (z).
SELECT
    feature_row, f.snapshot_date, model_name, column_id, weight,
    NOT is_text AND number IS NULL AS was_filled,
    CASE WHEN is_text THEN CAST(word IS NOT DISTINCT FROM category AS INT)
         WHEN NOT is_text THEN coalesce(number, fill_value)
         ELSE 0 END AS x,
    (x - center) / if(spread = 0, 1, spread) AS z
FROM feature_rows f CROSS JOIN model_columns LEFT JOIN feature_values USING (feature_row, feature)
