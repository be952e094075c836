SELECT code, day_type, hour, days, sum(population) / days AS avg_population, sum(ots) / days AS avg_ots
FROM (
    SELECT *, if(isodow(date) > 5, 'Weekend', 'Weekday') AS day_type,
        count(DISTINCT date) OVER (PARTITION BY code, isodow(date) > 5) AS days
    FROM hour_rows
    WHERE known_site AND date IS NOT NULL
)
GROUP BY code, day_type, hour, days
