SELECT * EXCLUDE (training_row, numbers) FROM training_rows
