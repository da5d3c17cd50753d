SELECT DISTINCT * FROM gold_label_store
