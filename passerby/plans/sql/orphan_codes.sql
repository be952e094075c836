SELECT code, count(*) AS row_count,
    sum(population) FILTER (is_grand_total = 1) AS population_all_hours,
    sum(population) FILTER (is_grand_total = 1 AND hour = 25) AS population
FROM footfall
WHERE code IS NOT NULL AND NOT known_site
GROUP BY code
