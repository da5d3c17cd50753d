SELECT
    n.table_name, c.snapshot_date,
    count(*) FILTER (day(r.snapshot_date) = 1 AND received_at < c.snapshot_date + INTERVAL 1 MONTH) AS n_on_time,
    count(*) FILTER (day(r.snapshot_date) = 1) - n_on_time AS n_late,
    count(*) FILTER (day(r.snapshot_date) > 1) AS n_off_cycle,
    bool_and(n_on_time > 0) OVER (PARTITION BY c.snapshot_date) AS month_ready
FROM source_names n
CROSS JOIN calendar c
LEFT JOIN source_rows r ON r.table_name = n.table_name AND date_trunc('month', r.snapshot_date) = c.snapshot_date
GROUP BY n.table_name, c.snapshot_date
