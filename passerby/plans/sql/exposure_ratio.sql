SELECT code, sum(pas) AS pas, sum(ots) AS ots, sum(ots) / nullif(sum(pas), 0) AS exposure_ratio
FROM day_rows
WHERE known_site
GROUP BY code
