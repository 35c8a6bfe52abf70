SELECT * FROM _median_decks
