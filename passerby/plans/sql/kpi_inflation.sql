SELECT code,
    sum(population) FILTER (hour <> 25) / nullif(sum(population) FILTER (hour = 25), 0) AS population_inflation,
    sum(pas) FILTER (hour <> 25) / nullif(sum(pas) FILTER (hour = 25), 0) AS pas_inflation,
    sum(ots) FILTER (hour <> 25) / nullif(sum(ots) FILTER (hour = 25), 0) AS ots_inflation
FROM total_rows
WHERE known_site
GROUP BY code
