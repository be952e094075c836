SELECT code, year_month, sum(population) AS exposures_population, sum(pas) AS exposures_pas, sum(ots) AS exposures_ots
FROM hour_rows
WHERE hour IN (7, 8, 9) AND date IS NOT NULL
GROUP BY ALL
