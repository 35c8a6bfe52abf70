SELECT count(*) AS total_runs,
       CAST(sum(CAST(expansion_enabled AS INTEGER)) AS BIGINT) AS with_expansion,
       with_expansion / total_runs AS rate
FROM _runs
