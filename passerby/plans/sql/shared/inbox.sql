-- The picked files, and every field of every waiting line under its header name.
headers AS (
    SELECT *, coalesce(string_split(nullif(regexp_replace(header, '^\x{FEFF}', ''), ''), ','), []) AS names
    FROM deliveries
),
picked_files AS (
    SELECT * FROM headers
    WHERE ends_with(source_file, '.csv') AND CASE feed
        WHEN 'footfall' THEN contains(lower(source_file), 'footfall')
        WHEN 'demographics' THEN contains(lower(source_file), 'demograph')
        WHEN 'brand_affinity' THEN contains(translate(lower(source_file), '_ ', ''), 'brandaffinity')
    END
),
standard_names AS (
    SELECT feed, replace(upper(column_name), 'DISPLAY_NAME', 'DISPLAY NAME') AS name
    FROM (
        SELECT 'footfall' AS feed, column_name FROM (DESCRIBE footfall_raw)
        UNION ALL SELECT 'demographics', column_name FROM (DESCRIBE demographics_raw)
        UNION ALL SELECT 'brand_affinity', column_name FROM (DESCRIBE affinity_raw)
    )
    WHERE column_name NOT IN ('row_no', 'source_file')
),
missing_names AS (
    SELECT source_file, name FROM picked_files JOIN standard_names USING (feed)
    WHERE NOT list_contains(names, name)
        AND NOT (feed = 'footfall' AND name IN ('DISPLAY NAME', 'LATITUDE', 'LONGITUDE'))
        AND NOT (feed = 'demographics' AND ends_with(name, '_REACH'))
),
line_fields AS (
    SELECT row_no, source_file, name,
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') AS text,
        CASE WHEN isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number,
        CASE WHEN number = trunc(number) THEN try_cast(number AS INT) END AS whole
    FROM (
        SELECT row_no, source_file, unnest(names) AS name,
            unnest(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)) AS field
        FROM inbox_lines JOIN headers USING (source_file)
        WHERE trim(line) <> ''
    )
    WHERE name IS NOT NULL
),
loadable_fields AS (
    SELECT line_fields.*, feed FROM line_fields JOIN picked_files USING (source_file)
    WHERE source_file NOT IN (SELECT source_file FROM missing_names WHERE name NOT IN ('LATITUDE', 'LONGITUDE'))
),
loadable_lines AS (
    SELECT feed, source_file, row_no,
        map_from_entries(list((name, text))) AS texts,
        map_from_entries(list((name, number))) AS numbers,
        map_from_entries(list((name, whole))) AS wholes
    FROM loadable_fields
    GROUP BY ALL
),
loaded_footfall AS (
    SELECT * FROM (
        SELECT texts['CODE'] AS code, wholes['RADIUS'] AS radius, wholes['HOUR'] AS hour, wholes['DAY'] AS day,
            wholes['MONTH'] AS month, wholes['YEAR'] AS year,
            texts['MOVEMENT_MODALITY'] AS movement_modality, texts['VISITATION_MODALITY'] AS visitation_modality,
            wholes['NUMBER_OF_USERS'] AS number_of_users, wholes['NUMBER_OF_SIGNALS'] AS number_of_signals,
            numbers['DWELL_TIME'] AS dwell_time, numbers['REACH'] AS reach,
            numbers['EXTRAPOLATED_NUMBER_OF_USERS'] AS extrapolated_number_of_users,
            numbers['EXTRAPOLATED_NUMBER_OF_SIGNALS'] AS extrapolated_number_of_signals,
            numbers['EXTRAPOLATED_USERS_2'] AS extrapolated_users_2,
            numbers['EXTRAPOLATED_SIGNALS_2'] AS extrapolated_signals_2,
            wholes['NUMBER_OF_EYE_CONTACTS'] AS number_of_eye_contacts,
            wholes['NUMBER_OF_EYE_CONTACTS_WEIGHTED'] AS number_of_eye_contacts_weighted,
            numbers['EXTRAPOLATED_NUMBER_OF_EYE_CONTACTS'] AS extrapolated_number_of_eye_contacts,
            numbers['EXTRAPOLATED_NUMBER_OF_EYE_CONTACTS_WEIGHTED'] AS extrapolated_number_of_eye_contacts_weighted,
            numbers['EXTRAPOLATED_NUMBER_OF_EYE_CONTACTS_WEIGHTED_2'] AS extrapolated_number_of_eye_contacts_weighted_2,
            source_file
        FROM loadable_lines
        WHERE feed = 'footfall'
    )
    WHERE concat(*COLUMNS(* EXCLUDE (code, source_file))) <> ''
)
