SELECT * FROM _median_report
