WITH worst AS (
    SELECT loan_id, mob, max(dpd) AS dpd FROM silver_loans WHERE loan_start_date < DATE '2024-01-01' GROUP BY ALL
), outcomes AS (
    SELECT early.mob, early.dpd, late.dpd >= 30 AS final_bad
    FROM worst early JOIN worst late ON late.loan_id = early.loan_id AND late.mob = 10
)
SELECT
    dpd_limit, CAST(m.mob AS INT) AS mob,
    count(o.mob) AS n_loans,
    count(*) FILTER (dpd >= dpd_limit) AS n_flagged,
    count(*) FILTER (final_bad) AS n_final_bad,
    count(*) FILTER (dpd >= dpd_limit AND final_bad) AS n_both,
    n_both / nullif(n_flagged, 0) AS hit_rate,
    n_both / nullif(n_final_bad, 0) AS capture_rate
FROM unnest([30, 60, 90]) AS limits(dpd_limit) CROSS JOIN range(1, 10) AS m(mob) LEFT JOIN outcomes o ON o.mob = m.mob
GROUP BY dpd_limit, m.mob
