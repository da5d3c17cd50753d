-- One row per training row and numeric feature, with the value as it is and filled with the in-time median.
WITH cells AS (
    SELECT
        training_row, loan_id, customer_id, label_snapshot_date, label, period, feature, place,
        numbers[place] AS number
    FROM training_rows CROSS JOIN numeric_feature_names
), medians AS (
    SELECT place, median(number) FILTER (period = 'train_test') AS middle FROM cells GROUP BY place
)
SELECT *, CASE WHEN middle IS NOT NULL THEN coalesce(number, middle) END AS filled
FROM cells JOIN medians USING (place)
