SELECT play_id, ts, year, month, host, victory, ascension_level, "character", pmversion, expansion_enabled,
       picked_hat, floor_reached, playtime, killed_by, master_deck_size
FROM _runs
