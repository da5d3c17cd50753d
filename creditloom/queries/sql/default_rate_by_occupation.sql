SELECT
    application_date, occupation,
    count(*) AS n_loans, count(*) FILTER (label = 1) AS n_defaults, avg(label) AS default_rate
FROM labelled_applications l
LEFT JOIN silver_attributes a ON a.customer_id = l.customer_id AND a.snapshot_date = application_date
GROUP BY ALL
