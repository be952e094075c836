SELECT year_month, hour, if(hour BETWEEN 0 AND 23, printf('%02d:00', hour), NULL) AS hour_label,
    sum(population) AS population, sum(pas) AS pas, sum(ots) AS ots
FROM hour_rows
WHERE known_site AND date IS NOT NULL
GROUP BY ALL
