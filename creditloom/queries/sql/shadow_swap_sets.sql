WITH outcomes AS (
    SELECT customer_id, application_date AS snapshot_date, count(*) AS n_labels, sum(label) AS n_bad
    FROM labelled_applications
    GROUP BY ALL
), live AS (
    SELECT * FROM model_scores JOIN resolve_champion USING (model_name, snapshot_date) WHERE available
), decisions AS (
    SELECT
        c.snapshot_date, c.customer_id, o.model_name, CAST(cutoff AS INT) AS cutoff_pct, c.model_name AS champion_name,
        c.score < cutoff / 100 AS old, o.score < cutoff / 100 AS new
    FROM live c
    JOIN live o ON o.feature_row = c.feature_row AND o.model_name <> c.model_name
    CROSS JOIN range(10, 100, 10) AS cutoffs(cutoff)
    WHERE c.model_id = 'champion'
)
SELECT
    snapshot_date, model_name, cutoff_pct, champion_name,
    count(*) FILTER (old AND new) AS n_both_approve,
    count(*) FILTER (NOT old AND NOT new) AS n_both_decline,
    count(*) FILTER (new > old) AS n_swap_in,
    count(*) FILTER (new < old) AS n_swap_out,
    count(*) FILTER (new <> old) / count(*) AS swap_share,
    sum(n_bad) FILTER (new > old) / sum(n_labels) FILTER (new > old) AS swap_in_default_rate,
    sum(n_bad) FILTER (new < old) / sum(n_labels) FILTER (new < old) AS swap_out_default_rate
FROM decisions LEFT JOIN outcomes USING (customer_id, snapshot_date)
GROUP BY ALL
