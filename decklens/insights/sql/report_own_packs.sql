SELECT * FROM _pack_win_report WHERE NOT contains(pack, ':')
