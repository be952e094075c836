WITH segments AS (
    SELECT brand_affinity_category_name, movement_modality, visitation_modality, count(*) AS row_count,
        avg(brand_affinity_index) AS avg_index
    FROM affinity
    WHERE brand_affinity_index IS NOT NULL AND brand_affinity_category_name IS NOT NULL
        AND movement_modality IS NOT NULL AND visitation_modality IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, s.avg_index / overall.avg_index AS ratio_to_overall
FROM segments s
LEFT JOIN (FROM segments WHERE movement_modality = 'All' AND visitation_modality = 'All') overall
    USING (brand_affinity_category_name)
