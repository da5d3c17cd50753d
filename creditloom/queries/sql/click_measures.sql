-- Clickstream rows of known customers, with their measures as one list and as a key that sorts null lowest.
SELECT
    customer_id,
    snapshot_date,
    [*COLUMNS('^fe_')] AS measures,
    [coalesce(CAST(measure AS BIGINT), -9999999999) FOR measure IN measures] AS sort_key
FROM silver_clickstream
WHERE customer_id IS NOT NULL
