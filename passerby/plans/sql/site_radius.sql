SELECT code, max(radius) AS measured_radius, count(DISTINCT radius) AS radius_count
FROM day_rows
WHERE known_site AND radius IS NOT NULL
GROUP BY code
