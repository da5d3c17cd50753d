SELECT
    snapshot_date,
    count(mob) AS bronze_rows,
    count(mob) AS silver_rows,
    count(*) FILTER (mob = 6) AS n_labels,
    count(*) FILTER (mob = 6 AND dpd >= 30) AS n_defaults,
    n_defaults / nullif(n_labels, 0) AS default_rate
FROM calendar LEFT JOIN silver_loans USING (snapshot_date)
GROUP BY snapshot_date
