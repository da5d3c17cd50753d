WITH happenings AS (
    SELECT train_date AS event_date, 0 AS kind, train_date FROM select_champion
    UNION SELECT approved_on, 1, train_date FROM model_approvals WHERE approved_on >= train_date
), steps AS (
    SELECT
        CAST(row_number() OVER (ORDER BY event_date, kind, train_date) AS INT) AS step, event_date, train_date,
        CASE WHEN kind = 1 THEN 'promote' WHEN step = 1 THEN 'deploy' ELSE 'propose' END AS action,
        model_name AS winner
    FROM happenings JOIN select_champion USING (train_date)
)
SELECT
    *,
    (SELECT arg_max(winner, step) FROM steps e WHERE e.step <= s.step AND action <> 'propose') AS champion_after,
    if(action = 'propose', winner, NULL) AS proposal_after
FROM steps s
