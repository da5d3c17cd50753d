SELECT * FROM gold_feature_store WHERE snapshot_date = DATE '2024-12-01'
