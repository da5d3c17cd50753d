-- Each logged score with every label that its application got six months later.
SELECT model_id, s.customer_id, snapshot_date, score, label
FROM logged_scores s JOIN labelled_applications l ON l.customer_id = s.customer_id AND application_date = snapshot_date
