SELECT feed, movement_modality, visitation_modality, count(*) AS row_count, count(DISTINCT code) AS screens,
    count(DISTINCT year_month) AS months, min(hour) AS min_hour, max(hour) AS max_hour,
    if(feed = 'brand_affinity', count(DISTINCT brand_affinity_category_name), NULL) AS categories
FROM (
    SELECT 'footfall' AS feed, * FROM footfall
    UNION ALL BY NAME SELECT 'demographics' AS feed, * FROM demographics
    UNION ALL BY NAME SELECT 'brand_affinity' AS feed, * FROM affinity
)
GROUP BY feed, movement_modality, visitation_modality
