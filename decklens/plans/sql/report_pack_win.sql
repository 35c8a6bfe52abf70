SELECT * FROM _pack_win_report
