SELECT site_id, viewing_radius_geo AS listed_radius, max(radius) AS measured_radius,
    count(DISTINCT radius) AS radius_count
FROM sites JOIN day_rows ON code = site_id
GROUP BY site_id, viewing_radius_geo
HAVING max(radius) <> viewing_radius_geo
