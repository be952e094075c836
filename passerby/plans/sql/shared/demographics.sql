-- The clean profiles, their two long forms, and those of the whole audience with their footfall.
percentages AS (
    SELECT row_no, name, if(isnan(value), NULL, value) AS value
    FROM (SELECT row_no, COLUMNS('_reach$') FROM demographics_raw)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('_reach$')))
),
profile_rows AS (
    SELECT row_no, source_file, display_name, trim(left(display_name, 5), ' ') AS code,
        year || '-' || printf('%02d', month) AS year_month, hour, radius, title AS movement_modality,
        coalesce(male, 0) < 0.01 AS is_empty
    FROM demographics_raw
    JOIN (SELECT row_no, sum(value) AS male FROM percentages WHERE name GLOB 't1_1age*m_reach' GROUP BY ALL)
        USING (row_no)
    LEFT JOIN titles ON spelling = movement_modality
),
demographics AS (
    SELECT * FROM profile_rows
    WHERE NOT is_empty
    QUALIFY row_number() OVER (
        PARTITION BY source_file, code, year_month, hour, movement_modality ORDER BY radius NULLS LAST, row_no
    ) = 1
),
age_values AS (
    SELECT row_no, value, upper(name[-7]) AS gender,
        len([start FOR start IN [18, 25, 35, 45, 55, 65]
            IF start <= try_cast(regexp_extract(name, 'age(?:ge_)?([0-9]+)', 1) AS INT)])::INT AS age_sort
    FROM percentages
    WHERE regexp_full_match(name, 't1_1age[^t]+[mf]_reach')
),
age_long AS (
    SELECT code, year_month, hour, radius, movement_modality,
        ['Under 18', '18-24', '25-34', '35-44', '45-54', '55-64', '65+'][age_sort + 1] AS age_bracket,
        age_sort, gender, if(gender = 'M', 'Male', 'Female') AS gender_label,
        coalesce(sum(value), 0) AS reach_pct, source_file
    FROM demographics JOIN age_values USING (row_no)
    WHERE code IS NOT NULL AND year_month IS NOT NULL AND hour IS NOT NULL
        AND radius IS NOT NULL AND movement_modality IS NOT NULL
    GROUP BY ALL
),
class_long AS (
    SELECT code, year_month, hour, radius, movement_modality, source_file, name AS segment_column, value AS reach_pct,
        CASE split_part(name, '_', 1) WHEN 't9' THEN 'Social Grade' WHEN 't13' THEN 'Occupation' ELSE 'Industry' END
            AS breakdown
    FROM demographics JOIN percentages USING (row_no)
    WHERE NOT starts_with(name, 't1_') AND value IS NOT NULL
),
age_footfall AS (
    SELECT code, known_site, year_month, date, hour, age_bracket, gender, gender_label,
        reach_pct / 100 * population AS people,
        reach_pct / 100 * extrapolated_number_of_eye_contacts_weighted AS contacts
    FROM age_long a JOIN total_rows USING (code, year_month, hour)
    WHERE a.movement_modality = 'All'
),
class_footfall AS (
    SELECT code, year_month, date, hour, breakdown, segment_column, reach_pct / 100 * population AS people
    FROM class_long c JOIN total_rows USING (code, year_month, hour)
    WHERE c.movement_modality = 'All' AND known_site AND population IS NOT NULL
)
