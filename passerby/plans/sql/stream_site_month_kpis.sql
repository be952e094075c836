SELECT code, year_month, sum(population) AS population, sum(pas) AS pas, sum(ots) AS ots,
    count(*) AS day_rows, max(date) AS last_date
FROM day_rows
WHERE known_site AND date IS NOT NULL
GROUP BY ALL
