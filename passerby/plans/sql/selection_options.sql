SELECT filter_name, choice, count(*) AS site_count
FROM (SELECT site_id, display_name, nullif(network, '') AS network, city_geo AS city FROM sites)
UNPIVOT (choice FOR filter_name IN (site_id, display_name, network, city))
GROUP BY ALL
UNION ALL SELECT 'movement_group', unnest(['Pedestrians', 'Non_Pedestrians']), NULL
UNION ALL SELECT 'visitation', unnest(['Residents', 'Workers', 'Transient']), NULL
