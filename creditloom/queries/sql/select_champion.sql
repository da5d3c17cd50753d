SELECT
    train_date, model_name, auc_oot, auc_test, overfit_gap,
    count(*) OVER (PARTITION BY train_date) AS n_candidates,
    count(*) FILTER (eligible) OVER (PARTITION BY train_date) AS n_eligible
FROM model_leaderboard
QUALIFY rank_no = 1
