WITH delivered AS (
    SELECT source_file, count(*) AS raw_rows, count(*) FILTER (is_empty) AS zero_rows,
        count(*) FILTER (NOT is_empty AND radii > 1) AS multi_radius_rows,
        count(DISTINCT display_name) FILTER (NOT regexp_full_match(code, '[0-9]{5}')) AS invalid_names
    FROM (
        SELECT *, count(DISTINCT radius) OVER (
            PARTITION BY source_file, code, year_month, hour, movement_modality, is_empty
        ) AS radii
        FROM profile_rows
    )
    GROUP BY source_file
),
kept AS (SELECT source_file, count(*) AS profiles, count(DISTINCT code) AS codes FROM demographics GROUP BY ALL),
folded AS (
    SELECT source_file, count(*) AS slices,
        14 * count(DISTINCT code) * count(DISTINCT hour) * count(DISTINCT year_month)
            * count(DISTINCT movement_modality) AS bound
    FROM age_long
    GROUP BY source_file
)
SELECT source_file, raw_rows, zero_rows, raw_rows - zero_rows - coalesce(profiles, 0) AS collapsed_rows,
    coalesce(profiles, 0) AS clean_rows, multi_radius_rows, coalesce(codes, 0) AS screens, invalid_names,
    coalesce(slices, 0) AS long_rows, coalesce(bound, 0) AS long_bound, long_rows <= long_bound AS within_bound
FROM delivered LEFT JOIN kept USING (source_file) LEFT JOIN folded USING (source_file)
