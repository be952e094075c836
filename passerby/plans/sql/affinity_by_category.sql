SELECT
    CASE brand_affinity_category_name
        WHEN 'Colleges, Universities, Professional Schools, and Junior Colleges' THEN 'Colleges & universities'
        WHEN 'Bank' THEN 'Banks'
        WHEN 'Museums and Art Galleries' THEN 'Museums & galleries'
        WHEN 'HEALTHY AUDIENCE' THEN 'Healthy audience'
        WHEN 'Radio, Television, Consumer Electronics, and Music Stores' THEN 'Radio, TV & electronics'
        WHEN 'Motor Vehicle Dealers (New and Used)' THEN 'Car dealers'
        WHEN 'Eating Places/Restaurants' THEN 'Restaurants'
        WHEN 'Drinks_Out' THEN 'Drinks out'
        ELSE brand_affinity_category_name
    END AS category,
    avg(brand_affinity_index) AS avg_index,
    sum(proportion_of_target_users) AS proportion_sum,
    avg(brand_affinity_index) FILTER (is_default = 1) AS default_avg_index,
    sum(proportion_of_target_users) FILTER (is_default = 1) AS default_proportion_sum,
    avg(brand_affinity_index) > 100 AS over_index
FROM affinity
GROUP BY category
