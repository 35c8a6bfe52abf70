SELECT * FROM _card_wins WHERE total >= 100
