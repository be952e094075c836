SELECT concat(site_id, ' - ', display_name) AS site_label,
    row_number() OVER (ORDER BY round(sum(ots), 2) DESC NULLS LAST, site_id)::INT AS position,
    sum(population) AS population, sum(pas) AS pas, sum(ots) AS ots
FROM day_rows JOIN sites ON site_id = code
GROUP BY site_id, display_name
UNION ALL
SELECT 'Total', NULL, sum(population), sum(pas), sum(ots) FROM day_rows WHERE known_site
