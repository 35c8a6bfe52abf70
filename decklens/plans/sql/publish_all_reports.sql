SELECT * FROM _report_cells
