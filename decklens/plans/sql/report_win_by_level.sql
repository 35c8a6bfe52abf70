SELECT * FROM _level_report
