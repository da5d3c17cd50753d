SELECT * FROM behaviour_as_of SEMI JOIN click_measures USING (customer_id, snapshot_date)
