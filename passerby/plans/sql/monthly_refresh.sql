WITH coded AS (
    SELECT 'footfall' AS table_name, code FROM footfall
    UNION ALL SELECT 'demographics', code FROM demographics
    UNION ALL SELECT 'age_long', code FROM age_long
    UNION ALL SELECT 'class_long', code FROM class_long
    UNION ALL SELECT 'affinity', code FROM affinity
)
SELECT t.table_name, count(coded.table_name) AS row_count, count(DISTINCT code) AS screens,
    count(coded.table_name) - count(site_id) AS unknown_rows
FROM unnest(['footfall', 'demographics', 'age_long', 'class_long', 'affinity']) t(table_name)
LEFT JOIN coded ON coded.table_name = t.table_name
LEFT JOIN sites ON site_id = code
GROUP BY t.table_name
UNION ALL SELECT 'sites', count(*), NULL, NULL FROM sites
UNION ALL
SELECT 'calendar', coalesce(make_date(year(max(date)), 12, 31) - make_date(year(min(date)), 1, 1) + 1, 0), NULL, NULL
FROM footfall
UNION ALL
SELECT *, NULL, NULL FROM (VALUES ('hours', 24), ('movement_groups', 3), ('visitations', 4), ('metrics', 12))
