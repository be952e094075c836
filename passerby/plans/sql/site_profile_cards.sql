WITH located AS (
    SELECT site_id AS code, display_name, latitude_geo AS latitude, longitude_geo AS longitude FROM sites
    WHERE latitude_geo IS NOT NULL AND longitude_geo IS NOT NULL
),
points AS (
    SELECT latitude, longitude, min(display_name) AS display_name,
        coalesce(CASE WHEN count(*) = 1 THEN min(display_name) || ' - ID ' || min(code) END, 'Multiple sites') AS header
    FROM located
    GROUP BY latitude, longitude
),
populations AS (
    SELECT latitude, longitude, sum(population) AS population FROM hour_rows JOIN located USING (code) GROUP BY ALL
),
slices AS (
    SELECT latitude, longitude, breakdown, slice, sum(people) AS audience
    FROM (SELECT code, people, age_bracket AS age, gender_label AS gender FROM age_footfall WHERE people IS NOT NULL)
    UNPIVOT (slice FOR breakdown IN (age, gender))
    JOIN located USING (code)
    GROUP BY ALL
)
SELECT latitude, longitude, display_name, header, population, breakdown, slice, audience,
    audience / nullif(sum(audience) OVER (PARTITION BY latitude, longitude, breakdown), 0) AS share
FROM slices JOIN points USING (latitude, longitude) LEFT JOIN populations USING (latitude, longitude)
