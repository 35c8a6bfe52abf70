SELECT * FROM _pack_pick_report
