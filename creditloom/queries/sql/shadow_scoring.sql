SELECT model_id, customer_id, snapshot_date, model_name, score AS model_predictions
FROM model_scores JOIN resolve_champion USING (model_name, snapshot_date)
WHERE available
