-- One row per feature row and feature.
SELECT feature_row, snapshot_date, feature, false AS is_text, numbers[place] AS number, NULL AS word
FROM feature_rows CROSS JOIN numeric_feature_names
UNION ALL
SELECT
    feature_row, snapshot_date,
    unnest(['occupation', 'credit_mix', 'payment_of_min_amount', 'payment_behaviour']), true, NULL,
    unnest([occupation, credit_mix, payment_of_min_amount, payment_behaviour])
FROM feature_rows
