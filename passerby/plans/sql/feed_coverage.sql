SELECT code, year_month,
    count(*) FILTER (feed = 'footfall') AS footfall_rows,
    count(*) FILTER (feed = 'demographics') AS profile_rows,
    count(*) FILTER (feed = 'affinity') AS affinity_rows,
    count(DISTINCT date) AS footfall_days,
    code IN (SELECT site_id FROM sites) AS known_site,
    code IN (SELECT site_id FROM sites) AND count(DISTINCT feed) = 3 AS complete
FROM (
    SELECT 'footfall' AS feed, code, year_month, date FROM footfall
    UNION ALL SELECT 'demographics', code, year_month, NULL FROM demographics
    UNION ALL SELECT 'affinity', code, year_month, NULL FROM affinity
)
WHERE code IS NOT NULL AND year_month IS NOT NULL
GROUP BY code, year_month
