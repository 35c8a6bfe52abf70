SELECT * FROM _card_pick_report
