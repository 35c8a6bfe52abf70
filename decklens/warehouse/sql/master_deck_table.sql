SELECT play_id, year, month, raw_card, card AS card_id, upgrade_level FROM _copies
