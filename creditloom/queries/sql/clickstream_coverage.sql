WITH visitors AS (
    SELECT count(DISTINCT snapshot_date) AS n_snapshots
    FROM clickstream WHERE customer_id IS NOT NULL GROUP BY customer_id
), totals AS (
    SELECT
        (SELECT count(DISTINCT customer_id) FROM applicant_attributes) AS n_applicants,
        count(*) AS n_with_clickstream,
        (SELECT count(*) FROM customers_without_clickstream) AS n_without_clickstream,
        min(n_snapshots) AS min_snapshots,
        max(n_snapshots) AS max_snapshots
    FROM visitors
)
SELECT
    n_applicants, n_with_clickstream, n_without_clickstream,
    round(1000 * n_with_clickstream / nullif(n_applicants, 0)) / 10 AS coverage_pct,
    min_snapshots, max_snapshots
FROM totals
