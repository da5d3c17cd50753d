SELECT * FROM score_log QUALIFY scored_at = max(scored_at) OVER (PARTITION BY model_id, snapshot_date)
