SELECT *, hourly / nullif(daily, 0) AS inflation, CASE
    WHEN inflation BETWEEN 1.005 AND 1000000 THEN 'high'
    WHEN inflation >= 0.995 AND inflation < 1.005 THEN 'even'
    WHEN inflation >= -1000 AND inflation < 0.995 THEN 'low'
END AS status
FROM (
    SELECT code, year_month, metric,
        if(metric = 'dwell_time', avg(value) FILTER (hour = 25), sum(value) FILTER (hour = 25)) AS daily,
        if(metric = 'dwell_time', avg(value) FILTER (hour <> 25), sum(value) FILTER (hour <> 25)) AS hourly
    FROM metric_values
    WHERE known_site AND year_month IS NOT NULL
    GROUP BY code, year_month, metric
)
