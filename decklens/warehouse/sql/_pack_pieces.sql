-- Each non-empty, trimmed piece of each pack list.
SELECT * EXCLUDE (piece), regexp_replace(piece, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS pack
FROM (
    SELECT file_path, line_no, play_id, host, year, month, ts, victory, ascension_level, pmversion,
           unnest(string_split(current_packs, ',')) AS piece
    FROM _runs
)
WHERE pack <> ''
