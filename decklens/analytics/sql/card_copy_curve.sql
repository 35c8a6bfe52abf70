WITH curve AS (
    SELECT card, copies, count(*) AS decks, count(*) FILTER (victory) AS wins, wins / decks AS win_rate
    FROM _deck_cards
    GROUP BY card, copies
)
SELECT own.*, own.win_rate - fewer.win_rate AS rate_change
FROM curve AS own LEFT JOIN curve AS fewer ON fewer.card = own.card AND fewer.copies = own.copies - 1
