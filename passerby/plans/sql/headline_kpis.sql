SELECT year_month,
    sum(population) FILTER (known_site) AS population, sum(pas) FILTER (known_site) AS pas,
    sum(ots) FILTER (known_site) AS ots,
    sum(population) AS population_all, sum(pas) AS pas_all, sum(ots) AS ots_all
FROM day_rows
WHERE date IS NOT NULL
GROUP BY year_month
