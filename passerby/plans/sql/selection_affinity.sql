SELECT selection_id, brand_affinity_category_name, count(*) AS row_count, avg(brand_affinity_index) AS avg_index,
    sum(proportion_of_target_users) AS proportion_sum
FROM (
    SELECT * FROM selection_filters JOIN affinity ON any_code
    UNION ALL BY NAME SELECT * FROM selection_sites JOIN affinity USING (code) WHERE NOT any_code
)
WHERE (hours IS NULL OR list_contains(hours, hour))
    AND (coalesce(len(movement_groups), 0) = 0 OR list_contains(movement_groups, movement_modality))
    AND (coalesce(len(visitations), 0) = 0 OR list_contains(visitations, visitation_modality))
GROUP BY ALL
