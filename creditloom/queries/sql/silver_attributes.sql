SELECT
    customer_id,
    CASE WHEN trunc(years) BETWEEN 18 AND 100 THEN CAST(trunc(years) AS INT) END AS age,
    nullif(occupation, '_______') AS occupation,
    snapshot_date
FROM parsed_attributes SEMI JOIN calendar USING (snapshot_date)
