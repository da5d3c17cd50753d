WITH layout AS (
    SELECT '^' || array_to_string(['("(?:[^"]|"")*"|[^,"]*)' FOR n IN range(6)], ',') || '$' AS pattern
), split AS (
    SELECT line_id, file_name, CASE WHEN regexp_matches(line_text, pattern) THEN [
        regexp_extract(line_text, pattern, 1), regexp_extract(line_text, pattern, 2),
        regexp_extract(line_text, pattern, 3), regexp_extract(line_text, pattern, 4),
        regexp_extract(line_text, pattern, 5), regexp_extract(line_text, pattern, 6)
    ] END AS wrapped
    FROM attribute_feed, layout
    WHERE line_text <> 'customer_id,customer_name,age,ssn,occupation,snapshot_date'
), unwrapped AS (
    SELECT
        *,
        [nullif(if(w LIKE '"%', replace(w[2:-2], '""', '"'), w), '') FOR w IN wrapped] AS f,
        CASE WHEN regexp_full_match(f[6], '\d{4}-\d\d-\d\d') AND f[6] >= '0001'
            THEN TRY_CAST(f[6] AS DATE) END AS snapshot_date
    FROM split
)
SELECT
    line_id, file_name,
    CASE WHEN wrapped IS NULL THEN 'malformed' WHEN snapshot_date IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
    f[1] AS customer_id, f[2] AS customer_name, f[3] AS age, f[4] AS ssn, f[5] AS occupation, snapshot_date
FROM unwrapped
