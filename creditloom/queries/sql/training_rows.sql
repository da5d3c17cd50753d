-- The training set with a row id, and with its 83 numeric features as one list.
SELECT
    row_number() OVER (ORDER BY l, feature_row) AS training_row,
    loan_id, l.customer_id, label_snapshot_date, label,
    if(label_snapshot_date < DATE '2024-07-01', 'train_test', 'oot') AS period,
    application_date,
    feature_row IS NOT NULL AS has_features,
    f.* EXCLUDE (feature_row, customer_id, snapshot_date) REPLACE (
        list_resize(coalesce(financial_numbers, []), 17) AS financial_numbers,
        list_resize(coalesce(fe_mean, []), 20) AS fe_mean,
        list_resize(coalesce(fe_std, []), 20) AS fe_std,
        list_resize(coalesce(fe_latest, []), 20) AS fe_latest
    )
FROM labelled_applications l
LEFT JOIN feature_rows f ON f.customer_id = l.customer_id AND f.snapshot_date = application_date
WHERE label_snapshot_date BETWEEN DATE '2023-07-01' AND DATE '2024-08-31'
