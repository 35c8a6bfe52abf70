SELECT * FROM _pack_level_report
