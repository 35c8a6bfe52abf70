SELECT * FROM _expansion_report
