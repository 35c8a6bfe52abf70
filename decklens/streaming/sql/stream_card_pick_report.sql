SELECT card, pack, rarity, picked, seen, pick_rate FROM _card_picks JOIN _mapped_cards USING (card)
