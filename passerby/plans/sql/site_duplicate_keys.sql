SELECT if(starts_with(sheet, 'sites_'), 'site_lists', sheet) AS source, site_id,
    count(*) AS row_count, count(*) - 1 AS rows_removed
FROM sheet_ids
WHERE site_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
