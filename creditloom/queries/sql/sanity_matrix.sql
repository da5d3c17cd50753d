SELECT
    customer_id, f.snapshot_date, label,
    if(f.snapshot_date < DATE '2024-01-01', 'train', 'test') AS split,
    [coalesce(number, -999) FOR number IN numbers] AS features
FROM feature_rows f JOIN gold_label_store USING (customer_id)
