WITH published AS (
    SELECT
        model_name, train_date,
        round(b.auc_train, 4) AS auc_train, round(b.auc_test, 4) AS auc_test, round(b.auc_oot, 4) AS auc_oot,
        round(2 * b.auc_oot - 1, 3) AS gini_oot,
        round(b.auc_train - b.auc_test, 4) AS overfit_gap,
        overfit_gap <= 0.1 AS eligible,
        hp_params
    FROM model_bank b
)
SELECT * EXCLUDE (hp_params), CAST(row_number() OVER merit AS INT) AS rank_no, hp_params
FROM published
WINDOW merit AS (PARTITION BY train_date ORDER BY eligible DESC, auc_oot DESC, auc_test DESC, model_name)
