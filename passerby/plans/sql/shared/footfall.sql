-- Each spelling of a modality with its title case, the clean footfall rows and the levels of the cube.
titles AS (
    SELECT spelling,
        coalesce(array_to_string(
            [upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(spelling, '\pL+|\PL')], ''
        ), '') AS title
    FROM (
        SELECT unnest([movement_modality, visitation_modality]) AS spelling FROM footfall_raw
        UNION SELECT unnest([movement_modality, visitation_modality]) FROM affinity_raw
        UNION SELECT movement_modality FROM demographics_raw
    )
),
footfall_rows AS (
    SELECT *,
        CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS date,
        concat(*COLUMNS(* EXCLUDE (code, source_file))) AS all_values,
        all_values = '' AND coalesce(movement_modality, visitation_modality) IS NULL AS placeholder
    FROM (
        SELECT COLUMNS('^(code|radius|hour|day|month|year|.*_modality|number_of_.*|source_file)$'),
            if(isnan(COLUMNS('^(dwell_time|reach|extrapolated_.*)$')), NULL,
                COLUMNS('^(dwell_time|reach|extrapolated_.*)$')) AS "\0"
        FROM footfall_raw
    )
),
footfall AS (
    SELECT f.* REPLACE (m.title AS movement_modality, v.title AS visitation_modality),
        left(date::VARCHAR, 7) AS year_month,
        CASE WHEN m.title = 'All' AND v.title = 'All' THEN 1 ELSE 0 END AS is_grand_total,
        coalesce(code IN (SELECT site_id FROM sites), false) AS known_site,
        extrapolated_users_2 AS population,
        extrapolated_number_of_users AS pas,
        extrapolated_number_of_eye_contacts AS ots
    FROM footfall_rows f
    LEFT JOIN titles m ON m.spelling = f.movement_modality
    LEFT JOIN titles v ON v.spelling = f.visitation_modality
    WHERE NOT placeholder
),
total_rows AS (SELECT * FROM footfall WHERE is_grand_total = 1 AND hour IS NOT NULL),
day_rows AS (SELECT * FROM total_rows WHERE hour = 25),
hour_rows AS (SELECT * FROM total_rows WHERE hour <> 25),
axis_rows AS (
    SELECT *, 'movement' AS axis, movement_modality AS segment FROM footfall WHERE visitation_modality = 'All'
    UNION ALL
    SELECT *, 'visitation', visitation_modality FROM footfall WHERE movement_modality = 'All'
),
segment_rows AS (SELECT * FROM axis_rows WHERE segment IS DISTINCT FROM 'All'),
cell_totals AS (
    SELECT code, date, year_month, hour, radius, axis,
        max(number_of_users) FILTER (segment = 'All')::BIGINT AS total_users,
        sum(number_of_users) FILTER (segment <> 'All')::BIGINT AS segment_users,
        max(population) FILTER (segment = 'All') AS total_population,
        sum(population) FILTER (segment <> 'All') AS segment_population
    FROM axis_rows
    WHERE code IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL
    GROUP BY ALL
),
metric_values AS (
    SELECT * FROM (
        SELECT code, known_site, year_month, hour, COLUMNS('^(number_of_.*|dwell_time|extrapolated_.*)$')::DOUBLE
        FROM total_rows
    ) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (code, known_site, year_month, hour))))
),
monthly_inflation AS (
    SELECT year_month, metric,
        if(metric = 'dwell_time', avg(counted) FILTER (hour = 25), sum(counted) FILTER (hour = 25)) AS daily,
        if(metric = 'dwell_time', avg(counted) FILTER (hour <> 25), sum(counted) FILTER (hour <> 25)) AS hourly,
        hourly / nullif(daily, 0) AS inflation
    FROM (
        SELECT *, CASE WHEN known_site OR metric NOT IN (
            'extrapolated_users_2', 'extrapolated_number_of_users', 'extrapolated_number_of_eye_contacts'
        ) THEN value END AS counted
        FROM metric_values
    )
    WHERE year_month IS NOT NULL
    GROUP BY year_month, metric
),
banded_footfall AS (
    SELECT *, CASE
        WHEN is_grand_total = 0 OR hour IS DISTINCT FROM 25 OR pas IS NULL OR pas = 0 THEN '0 - No data'
        WHEN ots IS NULL OR ots = 0 THEN '5 - OTS=0 (anomaly)'
        WHEN ots / pas < 0.23 THEN '4 - Bottom 25%'
        WHEN ots / pas < 0.40 THEN '3 - Below median'
        WHEN ots / pas < 0.56 THEN '2 - Above median'
        ELSE '1 - Top 25%'
    END AS ratio_band
    FROM footfall
),
scatter_points AS (
    SELECT code, ratio_band, sum(pas) AS pas, sum(ots) AS ots
    FROM banded_footfall f
    WHERE known_site AND ratio_band[1] NOT IN ('0', '5')
    GROUP BY ALL
    HAVING sum(f.pas) > 0 AND sum(f.ots) > 0
)
