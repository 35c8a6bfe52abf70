SELECT ascension_level,
       CAST(round_even(quantile_cont(master_deck_size, 0.5), 0) AS INTEGER) AS median_deck_size,
       count(*) AS winning_runs
FROM _runs
WHERE victory
GROUP BY ascension_level
