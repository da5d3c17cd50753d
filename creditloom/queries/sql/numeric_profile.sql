WITH per_column AS (
    SELECT 'applicant_attributes' AS table_name, 'age' AS column_name, list(years) AS numbers FROM parsed_attributes
    UNION ALL
    SELECT 'applicant_financials', column_name, numbers
    FROM (
        SELECT list(CAST(COLUMNS(* EXCLUDE (
            customer_id, type_of_loan, credit_mix, credit_history_age, payment_of_min_amount, payment_behaviour,
            snapshot_date, received_at
        )) AS DOUBLE))
        FROM parsed_financials
    ) UNPIVOT INCLUDE NULLS (numbers FOR column_name IN (*))
)
SELECT
    table_name, column_name,
    coalesce(list_count(numbers), 0) AS n_values,
    list_min(numbers) AS min_value,
    list_max(numbers) AS max_value,
    list_aggregate(numbers, 'quantile_cont', 0.99) AS p99
FROM per_column
