SELECT code, year_month, radius, sum(population) AS population, sum(pas) AS pas, sum(ots) AS ots,
    sum(population) / nullif(sum(sum(population)) OVER site_month, 0) AS population_share
FROM day_rows
WHERE known_site AND date IS NOT NULL AND radius IS NOT NULL
GROUP BY code, year_month, radius
WINDOW site_month AS (PARTITION BY code, year_month)
QUALIFY count(*) OVER site_month > 1
