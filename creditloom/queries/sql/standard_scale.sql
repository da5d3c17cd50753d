WITH scaling AS (
    SELECT
        place,
        if(min(filled) = max(filled), min(filled), avg(filled)) AS mean,
        if(min(filled) = max(filled), 1, stddev_pop(filled)) AS deviation
    FROM training_values WHERE period = 'train_test' GROUP BY place
)
SELECT
    loan_id, customer_id, label_snapshot_date, label, period,
    list((filled - mean) / deviation ORDER BY place) AS features
FROM training_values LEFT JOIN scaling USING (place)
GROUP BY training_row, loan_id, customer_id, label_snapshot_date, label, period
