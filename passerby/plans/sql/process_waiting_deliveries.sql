WITH files AS (
    SELECT feed, source_file, CASE
        WHEN source_file IN (SELECT source_file FROM missing_names WHERE name NOT IN ('LATITUDE', 'LONGITUDE'))
            THEN 'LOAD ERROR'
        WHEN feed = 'demographics' AND unknown_age <> '' THEN 'LONG EXPORT ERROR'
        ELSE 'OK'
    END AS status
    FROM ({schema_drift}) SEMI JOIN inbox_lines USING (source_file)
),
profile_sums AS (
    SELECT row_no, sum(number) FILTER (upper(name) GLOB 'T1_1AGE*M_REACH') AS male,
        sum(number) FILTER (upper(name) GLOB '*_REACH' AND is_total IS NULL) AS percentages
    FROM loadable_fields
    LEFT JOIN (SELECT *, true AS is_total FROM standard_names WHERE regexp_matches(name, '^T1_1AGE(T|.*T_REACH)'))
        USING (feed, name)
    WHERE feed = 'demographics'
    GROUP BY ALL
),
waiting_profiles AS (
    SELECT source_file, row_no, trim(left(texts['DISPLAY NAME'], 5), ' ') AS code,
        wholes['YEAR'] || '-' || wholes['MONTH'] AS year_month, wholes['HOUR'] AS hour, wholes['RADIUS'] AS radius,
        lower(texts['MOVEMENT_MODALITY']) AS movement, percentages
    FROM loadable_lines JOIN profile_sums USING (row_no)
    WHERE male >= 0.01
    QUALIFY row_number() OVER (
        PARTITION BY source_file, code, year_month, hour, movement ORDER BY radius NULLS LAST, row_no
    ) = 1
),
written AS (
    SELECT source_file, code, extrapolated_users_2 AS control, 0 AS ages FROM loaded_footfall
    UNION ALL
    SELECT source_file, texts['CODE'], numbers['BRAND_AFFINITY_INDEX'], 0 FROM loadable_lines
    WHERE feed = 'brand_affinity' AND (numbers['BRAND_AFFINITY_INDEX'] < 0.001) IS NOT TRUE
    UNION ALL
    SELECT source_file, code, percentages, if(code || year_month || hour || radius || movement IS NULL, 0, 14)
    FROM waiting_profiles
)
SELECT feed, source_file, status,
    if(status = 'LOAD ERROR', NULL, count(ages)) AS clean_rows,
    if(status = 'LOAD ERROR', NULL, count(DISTINCT code)) AS screens,
    if(feed = 'demographics' AND status = 'OK', coalesce(sum(ages), 0), NULL)::BIGINT AS long_rows,
    sum(control) AS control_total
FROM files LEFT JOIN written USING (source_file)
GROUP BY feed, source_file, status
