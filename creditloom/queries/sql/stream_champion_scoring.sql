SELECT * FROM champion_scoring
