-- Raw attributes, with the finite number that the age text holds.
WITH parsed AS (
    SELECT *, TRY_CAST(regexp_extract(
        replace(age, '_', ''), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS years
    FROM applicant_attributes
)
SELECT * REPLACE (CASE WHEN isfinite(years) THEN years END AS years) FROM parsed
