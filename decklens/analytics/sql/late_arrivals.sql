SELECT year, month, played_month,
       CAST((year - year(played_month)) * 12 + month - month(played_month) AS INTEGER) AS months_late,
       count(*) AS runs,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM (SELECT year, month, CAST(date_trunc('month', ts) AS DATE) AS played_month FROM _runs)
GROUP BY year, month, played_month
