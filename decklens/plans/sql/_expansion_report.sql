SELECT CAST(1 AS BIGINT) AS row_no,
       count(*) AS total_runs,
       count(*) FILTER (expansion_enabled) AS with_expansion,
       printf('%.2f', with_expansion / greatest(total_runs, 1) * 100) AS rate
FROM _runs
