SELECT source_file, display_name, radius, year, month, hour, movement_modality, name AS column_name, number AS value
FROM loadable_fields
JOIN (
    SELECT row_no, texts['DISPLAY NAME'] AS display_name, wholes['RADIUS'] AS radius, wholes['YEAR'] AS year,
        wholes['MONTH'] AS month, wholes['HOUR'] AS hour, texts['MOVEMENT_MODALITY'] AS movement_modality
    FROM loadable_lines
    WHERE feed = 'demographics'
) USING (row_no)
WHERE number IS NOT NULL
    AND name NOT IN ('DISPLAY NAME', 'RADIUS', 'YEAR', 'MONTH', 'HOUR', 'MOVEMENT_MODALITY', 'LATITUDE', 'LONGITUDE')
