SELECT date,
    sum(population) FILTER (hour = 25) AS population, sum(pas) FILTER (hour = 25) AS pas,
    sum(ots) FILTER (hour = 25) AS ots,
    sum(population) FILTER (hour <> 25 AND known_site) AS hourly_population,
    sum(pas) FILTER (hour <> 25 AND known_site) AS hourly_pas,
    sum(ots) FILTER (hour <> 25 AND known_site) AS hourly_ots
FROM total_rows
WHERE date IS NOT NULL
GROUP BY date
