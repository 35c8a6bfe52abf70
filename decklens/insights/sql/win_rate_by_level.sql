SELECT * FROM _level_wins
