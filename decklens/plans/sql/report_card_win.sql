SELECT * FROM _card_win_report
