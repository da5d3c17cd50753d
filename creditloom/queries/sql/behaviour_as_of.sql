-- Behaviour features at every month in which a customer clicked or applied, from all rows up to it.
WITH moments AS (
    SELECT customer_id, snapshot_date FROM click_measures
    UNION SELECT customer_id, snapshot_date FROM silver_attributes
), history AS (
    SELECT m.customer_id, m.snapshot_date, c.snapshot_date AS click_date, measures, sort_key
    FROM moments m JOIN click_measures c ON c.customer_id = m.customer_id AND c.snapshot_date <= m.snapshot_date
), per_measure AS (
    SELECT customer_id, snapshot_date, n, avg(measures[n]) AS mean, stddev_samp(measures[n]) AS deviation
    FROM history, range(1, 21) AS numbers(n)
    GROUP BY ALL
), spread AS (
    SELECT customer_id, snapshot_date, list(mean ORDER BY n) AS fe_mean, list(deviation ORDER BY n) AS fe_std
    FROM per_measure
    GROUP BY ALL
), newest AS (
    SELECT
        customer_id, snapshot_date, count(*) AS n_history,
        first(measures ORDER BY click_date DESC, sort_key DESC) AS fe_latest
    FROM history
    GROUP BY ALL
)
SELECT customer_id, snapshot_date, n_history, fe_mean, fe_std, fe_latest
FROM newest JOIN spread USING (customer_id, snapshot_date)
