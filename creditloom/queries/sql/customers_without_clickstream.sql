SELECT customer_id FROM applicant_attributes WHERE customer_id IS NOT NULL
EXCEPT SELECT customer_id FROM clickstream
