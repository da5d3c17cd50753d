SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, occupation) AS INT) AS rank_no, occupation, count(*) AS n_rows
FROM applicant_attributes
WHERE occupation IS NOT NULL
GROUP BY occupation
QUALIFY rank_no <= 20
