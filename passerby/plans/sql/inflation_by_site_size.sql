SELECT quartile, count(*) AS sites, sum(daily) AS daily_population, sum(hourly) AS hourly_population,
    sum(hourly) / sum(daily) AS inflation
FROM (
    SELECT *, ntile(4) OVER (ORDER BY round(daily, 2), code)::INT AS quartile
    FROM (
        SELECT code, sum(population) FILTER (hour = 25) AS daily, sum(population) FILTER (hour <> 25) AS hourly
        FROM total_rows
        WHERE known_site
        GROUP BY code
    )
    WHERE daily > 0
)
GROUP BY quartile
