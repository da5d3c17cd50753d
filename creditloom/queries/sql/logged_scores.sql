SELECT * FROM score_log WHERE score BETWEEN 0 AND 1
