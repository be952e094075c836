SELECT texts['CODE'] AS code, texts['DISPLAY NAME'] AS display_name, wholes['RADIUS'] AS radius,
    wholes['TIME_INTERVAL'] AS time_interval, texts['TIME_INTERVAL_DESCRIPTION'] AS time_interval_description,
    texts['DAY_START'] AS day_start, texts['DAY_END'] AS day_end, wholes['MONTH'] AS month, wholes['YEAR'] AS year,
    texts['MOVEMENT_MODALITY'] AS movement_modality, texts['VISITATION_MODALITY'] AS visitation_modality,
    texts['BRAND_AFFINITY_CATEGORY_NAME'] AS brand_affinity_category_name,
    texts['BRAND_AFFINITY_PROFILING_TIME_INTERVAL'] AS brand_affinity_profiling_time_interval,
    numbers['BRAND_AFFINITY_DWELL_TIME'] AS brand_affinity_dwell_time,
    numbers['BRAND_AFFINITY_INDEX'] AS brand_affinity_index,
    numbers['PROPORTION_OF_TARGET_USERS'] AS proportion_of_target_users,
    source_file
FROM loadable_lines
WHERE feed = 'brand_affinity'
