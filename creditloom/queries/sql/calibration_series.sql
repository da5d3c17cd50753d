SELECT
    model_id, snapshot_date, avg_predicted_prob,
    rate AS actual_default_rate, avg_predicted_prob - rate AS calibration_gap
FROM model_monitoring
JOIN (SELECT snapshot_date, first(actual_default_rate ORDER BY model_id) AS rate FROM model_monitoring GROUP BY ALL)
    USING (snapshot_date)
