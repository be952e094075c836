SELECT source_file, code, year_month, hour, movement_modality, radii, row_count,
    max(spread) AS max_diff, count(*) FILTER (spread > 0)::INT AS differing_columns
FROM (
    SELECT source_file, code, year_month, hour, movement_modality, name, count(DISTINCT radius) AS radii,
        count(*) AS row_count, max(value) - min(value) AS spread
    FROM profile_rows JOIN percentages USING (row_no)
    WHERE NOT is_empty AND NOT regexp_full_match(name, 't1_1age(t.|.*t)_reach')
    GROUP BY ALL
)
WHERE radii > 1
GROUP BY source_file, code, year_month, hour, movement_modality, radii, row_count
