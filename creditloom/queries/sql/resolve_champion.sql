WITH requests AS (
    SELECT 'champion' AS model_id, snapshot_date, (
        SELECT arg_max(champion_after, step) FROM promote_champion WHERE event_date <= snapshot_date
    ) AS model_name
    FROM calendar
    UNION ALL SELECT model_name, snapshot_date, model_name FROM calendar CROSS JOIN model_bank
)
SELECT model_id, snapshot_date, model_name, coalesce(train_date <= snapshot_date, false) AS available
FROM requests LEFT JOIN model_bank USING (model_name)
