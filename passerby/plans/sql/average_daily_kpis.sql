SELECT network, avg(COLUMNS('^(daily|hourly)_.*')) AS "avg_\0"
FROM (
    SELECT network, date,
        sum(population) FILTER (hour = 25) AS daily_population, sum(pas) FILTER (hour = 25) AS daily_pas,
        sum(ots) FILTER (hour = 25) AS daily_ots,
        sum(population) FILTER (hour <> 25) AS hourly_population, sum(pas) FILTER (hour <> 25) AS hourly_pas,
        sum(ots) FILTER (hour <> 25) AS hourly_ots
    FROM total_rows JOIN sites ON site_id = code
    WHERE date IS NOT NULL
    GROUP BY network, date
)
GROUP BY network
