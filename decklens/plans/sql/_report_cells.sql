SELECT 'Win Rate by Ascension Level' AS title, row_no, [*COLUMNS(* EXCLUDE (row_no))] AS cells
FROM (SELECT row_no, CAST(COLUMNS(* EXCLUDE (row_no)) AS VARCHAR) FROM _level_report)
UNION ALL
SELECT 'Pack Pick Rate' AS title, row_no, [*COLUMNS(* EXCLUDE (row_no))] AS cells
FROM (SELECT row_no, CAST(COLUMNS(* EXCLUDE (row_no)) AS VARCHAR) FROM _pack_pick_report)
UNION ALL
SELECT 'Pack Win Rate' AS title, row_no, [*COLUMNS(* EXCLUDE (row_no))] AS cells
FROM (SELECT row_no, CAST(COLUMNS(* EXCLUDE (row_no)) AS VARCHAR) FROM _pack_win_report)
UNION ALL
SELECT 'Card Pick Rate' AS title, row_no, [*COLUMNS(* EXCLUDE (row_no))] AS cells
FROM (SELECT row_no, CAST(COLUMNS(* EXCLUDE (row_no)) AS VARCHAR) FROM _card_pick_report)
UNION ALL
SELECT 'Win Rate by Card' AS title, row_no, [*COLUMNS(* EXCLUDE (row_no))] AS cells
FROM (SELECT row_no, CAST(COLUMNS(* EXCLUDE (row_no)) AS VARCHAR) FROM _card_win_report)
UNION ALL
SELECT 'Win Rate by Pack and Asc' AS title, row_no, [*COLUMNS(* EXCLUDE (row_no))] AS cells
FROM (SELECT row_no, CAST(COLUMNS(* EXCLUDE (row_no)) AS VARCHAR) FROM _pack_level_report)
UNION ALL
SELECT 'Median Deck Sizes' AS title, row_no, [*COLUMNS(* EXCLUDE (row_no))] AS cells
FROM (SELECT row_no, CAST(COLUMNS(* EXCLUDE (row_no)) AS VARCHAR) FROM _median_report)
UNION ALL
SELECT 'Expansion Pack Usage' AS title, row_no, [*COLUMNS(* EXCLUDE (row_no))] AS cells
FROM (SELECT row_no, CAST(COLUMNS(* EXCLUDE (row_no)) AS VARCHAR) FROM _expansion_report)
