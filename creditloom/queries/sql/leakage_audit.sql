WITH pairs AS (
    SELECT
        customer_id, a.snapshot_date,
        c.snapshot_date <= a.snapshot_date AS past,
        past AND received_at >= a.snapshot_date + INTERVAL 1 MONTH AS hindsight
    FROM (SELECT DISTINCT customer_id, snapshot_date FROM silver_attributes WHERE customer_id IS NOT NULL) a
    LEFT JOIN (SELECT * FROM clickstream SEMI JOIN calendar USING (snapshot_date)) c USING (customer_id)
)
SELECT
    snapshot_date,
    count(DISTINCT customer_id) AS n_applications,
    count(*) FILTER (past) AS n_history_rows,
    count(*) FILTER (NOT past) AS n_future_rows,
    count(*) FILTER (hindsight) AS n_hindsight_rows,
    count(DISTINCT customer_id) FILTER (past) AS n_with_history,
    count(DISTINCT customer_id) FILTER (NOT past) AS n_with_future,
    count(DISTINCT customer_id) FILTER (hindsight) AS n_with_hindsight
FROM pairs
GROUP BY ALL
