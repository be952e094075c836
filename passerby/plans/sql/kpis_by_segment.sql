SELECT year_month, axis, segment, sum(population) AS population, sum(pas) AS pas, sum(ots) AS ots
FROM segment_rows
WHERE hour = 25 AND date IS NOT NULL
GROUP BY ALL
