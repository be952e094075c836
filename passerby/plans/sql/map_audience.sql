SELECT latitude_geo AS latitude, longitude_geo AS longitude, count(DISTINCT code) AS screens,
    sum(population) AS population
FROM hour_rows JOIN sites ON site_id = code
WHERE latitude_geo IS NOT NULL AND longitude_geo IS NOT NULL
GROUP BY ALL
