-- One run per record, with defaults filled in.
SELECT file_path, line_no, epoch_time, host,
       CAST(split_part(file_path, '/', 1) AS INTEGER) AS year,
       CAST(split_part(file_path, '/', 2) AS INTEGER) AS month,
       make_timestamp(CAST(epoch_time * 1000000 AS BIGINT)) AS ts,
       event.play_id, event.pmversion, event.picked_hat, event.killed_by,
       event.character_chosen AS "character",
       event.victory IS TRUE AS victory,
       event.enabled_expansion_packs IS TRUE AS expansion_enabled,
       ifnull(event.ascension_level, 0) AS ascension_level,
       ifnull(event.playtime, 0) AS playtime,
       ifnull(event.floor_reached, 0) AS floor_reached,
       ifnull(len(event.master_deck), 0) AS master_deck_size,
       event.current_packs, event.pack_choices, event.card_choices, event.master_deck
FROM run_records
