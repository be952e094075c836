-- The clean brand affinity rows.
affinity AS (
    SELECT code, year || '-' || printf('%02d', month) AS year_month, time_interval - 1 AS hour, radius,
        m.title AS movement_modality, v.title AS visitation_modality,
        CASE WHEN m.title = 'All' AND v.title = 'All' THEN 1 ELSE 0 END AS is_default,
        brand_affinity_category_name,
        if(isnan(a.brand_affinity_index), NULL, a.brand_affinity_index) AS brand_affinity_index,
        if(isnan(a.brand_affinity_dwell_time), NULL, a.brand_affinity_dwell_time) AS brand_affinity_dwell_time,
        if(isnan(a.proportion_of_target_users), NULL, a.proportion_of_target_users) AS proportion_of_target_users,
        source_file
    FROM affinity_raw a
    LEFT JOIN titles m ON m.spelling = a.movement_modality
    LEFT JOIN titles v ON v.spelling = a.visitation_modality
    WHERE (a.brand_affinity_index < 0.001) IS NOT TRUE
)
