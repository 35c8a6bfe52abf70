WITH cards AS (SELECT card, count(*) AS held, count(*) FILTER (victory) / held AS rate FROM _deck_cards GROUP BY card),
pairs AS (
    SELECT a.card AS card_a, b.card AS card_b, count(*) AS decks, count(*) FILTER (a.victory) AS wins
    FROM _deck_cards AS a JOIN _deck_cards AS b USING (file_path, line_no)
    WHERE a.card < b.card
    GROUP BY ALL
)
SELECT pairs.*, wins / decks AS win_rate,
       decks * (SELECT count(DISTINCT (file_path, line_no)) FROM _deck_cards) / (a.held * b.held) AS lift,
       a.rate AS rate_a, b.rate AS rate_b
FROM pairs JOIN cards AS a ON a.card = card_a JOIN cards AS b ON b.card = card_b
WHERE decks >= 20
