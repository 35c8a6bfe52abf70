WITH offered AS (
    SELECT DISTINCT card, pack, file_path, line_no FROM _card_offers JOIN _run_packs USING (file_path, line_no)
),
best AS (
    SELECT card, pack AS likely_pack, count(*) AS together
    FROM offered JOIN (SELECT pack, count(*) AS pack_runs FROM _run_packs GROUP BY pack) USING (pack)
    GROUP BY card, pack, pack_runs
    QUALIFY row_number() OVER (PARTITION BY card ORDER BY count(*) DESC, pack_runs, pack) = 1
)
SELECT card, offered_runs, likely_pack, together / offered_runs AS share, pack AS mapped_pack,
       CASE WHEN offered_runs < 20 OR share < 0.9 THEN 'unsure' WHEN pack IS NULL THEN 'missing'
            WHEN pack = likely_pack THEN 'agrees' ELSE 'differs' END AS status
FROM (SELECT card, count(DISTINCT (file_path, line_no)) AS offered_runs FROM offered GROUP BY card)
JOIN best USING (card)
LEFT JOIN _mapped_cards USING (card)
