SELECT week_start, ['city', 'network', NULL, 'all'][grouping(network, city) + 1] AS level, network, city,
    count(DISTINCT code) AS screens, sum(population) AS population, sum(pas) AS pas, sum(ots) AS ots
FROM (
    SELECT *, date_trunc('week', date)::DATE AS week_start, city_geo AS city
    FROM day_rows JOIN sites ON site_id = code
    WHERE date IS NOT NULL
)
GROUP BY week_start, ROLLUP (network, city)
