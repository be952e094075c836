SELECT 'demographics' AS feed, source_file, display_name AS raw_value, code, count(*) AS row_count
FROM profile_rows
WHERE NOT regexp_full_match(code, '[0-9]{5}')
GROUP BY ALL
UNION ALL
SELECT 'brand_affinity', source_file, code, code, count(*)
FROM affinity_raw
WHERE NOT (regexp_full_match(code, '[0-9]{5}') AND code >= '10000')
GROUP BY ALL
