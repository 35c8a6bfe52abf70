-- Each card of each final deck, once.
SELECT file_path, line_no, victory, card,
       count(*) AS copies,
       count(*) FILTER (upgrade_level > 0) AS upgraded,
       max(upgrade_level) AS max_upgrade
FROM _copies
WHERE card IS NOT NULL
GROUP BY ALL
