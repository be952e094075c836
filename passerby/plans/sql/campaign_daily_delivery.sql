SELECT campaign_id, date, count(DISTINCT code) AS measured_sites,
    sum(population) AS population, sum(pas) AS pas, sum(ots) AS ots
FROM delivered_rows
WHERE date IS NOT NULL
GROUP BY ALL
