SELECT row_number() OVER (ORDER BY ascension_level) AS row_no, ascension_level, median_deck_size
FROM _median_decks
WHERE winning_runs > 1
