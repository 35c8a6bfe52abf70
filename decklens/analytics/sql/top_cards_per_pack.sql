WITH cards AS (
    SELECT pack, card, count(*) AS decks, count(*) FILTER (victory) / count(*) AS win_rate
    FROM _deck_cards JOIN _mapped_cards USING (card)
    GROUP BY ALL
    HAVING decks >= 20
)
SELECT pack, side, CAST(place AS INTEGER) AS place, card, decks, win_rate
FROM (
    SELECT *, 'best' AS side, row_number() OVER (PARTITION BY pack ORDER BY win_rate DESC, decks DESC, card) AS place
    FROM cards
    UNION ALL
    SELECT *, 'worst', row_number() OVER (PARTITION BY pack ORDER BY win_rate, decks DESC, card)
    FROM cards
)
WHERE place <= 3
