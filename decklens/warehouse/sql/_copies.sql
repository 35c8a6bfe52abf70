-- Each element of each final deck.
SELECT *,
       regexp_replace(raw_card, '[+][0-9]+$', '') AS card,
       ifnull(TRY_CAST(regexp_extract(raw_card, '[+]([0-9]+)$', 1) AS INTEGER), 0) AS upgrade_level
FROM (SELECT file_path, line_no, play_id, year, month, victory, unnest(master_deck) AS raw_card FROM _runs)
