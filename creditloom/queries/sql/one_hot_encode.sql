WITH texts AS (
    SELECT *, [occupation, credit_mix, payment_of_min_amount, payment_behaviour] AS words FROM training_rows
), places AS (
    SELECT n, words[n] AS word FROM texts, range(1, 5) AS features(n)
    UNION SELECT n, NULL FROM range(1, 5) AS features(n)
)
SELECT
    loan_id, customer_id, label_snapshot_date, label, period,
    list(CAST(words[n] IS NOT DISTINCT FROM word AS INT) ORDER BY n, word NULLS LAST) AS indicators
FROM texts CROSS JOIN places
GROUP BY training_row, loan_id, customer_id, label_snapshot_date, label, period
