WITH verdicts AS (
    SELECT file_path, line_no, event.play_id,
           event.play_id IS NULL OR event.play_id = '' AS missing_id,
           epoch_time IS NULL OR epoch_time <= 0 AS missing_time,
           event.victory IS NULL AS missing_outcome,
           event.ascension_level IS NULL OR event.ascension_level NOT BETWEEN 0 AND 20 AS bad_level,
           event.playtime < 0 OR event.floor_reached < 0 AS negative_number,
           event.victory AND event.killed_by IS NOT NULL AS killed_winner,
           regexp_full_match(ifnull(event.current_packs, ''), '[,\p{Zs}]*') AS no_packs,
           ifnull(len(event.master_deck), 0) = 0 AS empty_deck,
           len([1 FOR draft IN event.pack_choices IF draft.picked IS NULL]) > 0 AS pickless_draft
    FROM run_records
)
SELECT file_path, line_no, rule, play_id
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (file_path, line_no, play_id)) INTO NAME rule VALUE broken)
WHERE broken
