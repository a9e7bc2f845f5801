SELECT * FROM valid_returns
