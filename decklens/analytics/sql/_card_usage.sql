SELECT card, ifnull(seen, 0) AS seen, ifnull(picked, 0) AS picked,
       ifnull(copies, 0) AS copies, ifnull(won_copies, 0) AS won_copies
FROM _card_picks
FULL JOIN (
    SELECT card, count(*) AS copies, count(*) FILTER (victory) AS won_copies FROM _copies GROUP BY card
) USING (card)
WHERE card IS NOT NULL
