SELECT title, row_no,
       array_to_string([ifnull(cell, 'None') FOR cell IN cells], ', ') AS line,
       count(*) OVER (PARTITION BY title) AS total_rows
FROM _report_cells
QUALIFY row_no <= 10
