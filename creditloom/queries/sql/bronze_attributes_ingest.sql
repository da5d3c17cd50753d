SELECT * FROM applicant_attributes SEMI JOIN calendar USING (snapshot_date)
