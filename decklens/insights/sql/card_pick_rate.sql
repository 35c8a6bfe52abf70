SELECT * FROM _card_picks WHERE seen >= 100
