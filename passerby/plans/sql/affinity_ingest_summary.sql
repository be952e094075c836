SELECT source_file, count(*) AS raw_rows,
    count(*) FILTER (brand_affinity_index < 0.001) AS index_zeros,
    count(*) FILTER (brand_affinity_dwell_time < 0.001) AS dwell_zeros,
    count(*) FILTER (proportion_of_target_users < 0.001) AS proportion_zeros,
    index_zeros = dwell_zeros AND dwell_zeros = proportion_zeros AS zeros_agree,
    (SELECT count(*) FROM affinity a WHERE a.source_file = r.source_file) AS clean_rows,
    (SELECT count(DISTINCT a.code) FROM affinity a WHERE a.source_file = r.source_file) AS screens,
    (SELECT count(DISTINCT a.brand_affinity_category_name) FROM affinity a WHERE a.source_file = r.source_file)
        AS categories,
    count(DISTINCT code) FILTER (kept IS NULL) AS lost_screens
FROM affinity_raw r LEFT JOIN (SELECT DISTINCT source_file, code, true AS kept FROM affinity) USING (source_file, code)
GROUP BY r.source_file
