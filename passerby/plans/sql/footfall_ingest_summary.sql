SELECT coalesce(source_file, 'TOTAL') AS source_file, count(*) AS raw_rows,
    count(*) FILTER (placeholder) AS placeholder_rows, count(*) FILTER (NOT placeholder) AS clean_rows,
    count(DISTINCT code) FILTER (placeholder) AS placeholder_screens,
    count(*) FILTER (total AND hour = 25) AS daily_total_rows,
    count(*) FILTER (total AND hour IS DISTINCT FROM 25) AS hourly_total_rows,
    min(date) AS first_date, max(date) AS last_date, count(DISTINCT code) FILTER (NOT placeholder) AS screens,
    CASE WHEN grouping(f.source_file) = 0 THEN count(*) >= 1048575 END AS truncated,
    CASE WHEN grouping(f.source_file) = 0 THEN count(*) IN (1048575, 1048576) END AS at_limit
FROM (SELECT *, upper(movement_modality) = 'ALL' AND upper(visitation_modality) = 'ALL' AS total FROM footfall_rows) f
GROUP BY ROLLUP (f.source_file)
