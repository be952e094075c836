SELECT feed, source_file, column_name, count(*) FILTER (is_null) AS null_rows
FROM (
    SELECT 'footfall' AS feed, * FROM (
        SELECT source_file,
            (COLUMNS('^(code|hour|.*_modality|day|month|year|date)$') IS NULL AND NOT placeholder) AS "\0"
        FROM footfall_rows
    ) UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE source_file)))
    UNION ALL
    SELECT 'demographics', * FROM (
        SELECT source_file, COLUMNS('^(display_name|hour|month|year|movement_modality)$') IS NULL AS "\0"
        FROM demographics_raw
    ) UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE source_file)))
    UNION ALL
    SELECT 'brand_affinity', * FROM (
        SELECT source_file, COLUMNS('^(code|time_interval|month|year|.*_modality|.*_category_name)$') IS NULL AS "\0",
            if(isnan(brand_affinity_index), NULL, brand_affinity_index) IS NULL AS brand_affinity_index
        FROM affinity_raw
    ) UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE source_file)))
)
GROUP BY feed, source_file, column_name
