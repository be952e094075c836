WITH period_values AS (
    SELECT source_file, name, whole FROM (
        SELECT source_file, year AS "YEAR", month AS "MONTH" FROM footfall_raw
        UNION ALL SELECT source_file, year, month FROM demographics_raw
        UNION ALL SELECT source_file, year, month FROM affinity_raw
    ) UNPIVOT (whole FOR name IN ("YEAR", "MONTH"))
    UNION ALL SELECT source_file, name, whole FROM line_fields WHERE name IN ('YEAR', 'MONTH') AND whole IS NOT NULL
),
commonest AS (
    SELECT source_file, name, whole FROM period_values
    GROUP BY source_file, name, whole
    QUALIFY row_number() OVER (PARTITION BY source_file, name ORDER BY count(*) DESC, whole) = 1
),
files AS (
    SELECT source_file, feed, regexp_matches(source_file, '^[0-9]{4}_[0-9]{2}_[A-Za-z]{3}_') AS standard
    FROM deliveries
    WHERE ends_with(lower(source_file), '.csv')
),
renamed AS (
    SELECT f.source_file, feed, y.whole AS year, m.whole AS month,
        printf('%d_%02d_%s_%s.csv', y.whole, m.whole, left(monthname(try(make_date(2000, m.whole, 1))), 3),
            CASE feed WHEN 'footfall' THEN 'Footfall' WHEN 'demographics' THEN 'Demographics' ELSE 'BrandAffinity' END
        ) AS target
    FROM files f
    JOIN commonest y ON y.source_file = f.source_file AND y.name = 'YEAR'
    JOIN commonest m ON m.source_file = f.source_file AND m.name = 'MONTH'
    WHERE NOT standard AND m.whole BETWEEN 1 AND 12
)
SELECT f.source_file, f.feed, year, month, if(standard, f.source_file, r.target) AS target, CASE
    WHEN standard THEN 'standard'
    WHEN r.target IS NULL THEN 'unreadable'
    WHEN EXISTS (FROM deliveries d WHERE d.feed = f.feed AND d.source_file = r.target) THEN 'duplicate'
    WHEN EXISTS (FROM renamed e WHERE e.target = r.target AND e.source_file < f.source_file) THEN 'duplicate'
    ELSE 'new'
END AS status
FROM files f LEFT JOIN renamed r USING (source_file)
