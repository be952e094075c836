SELECT campaign_id, section, item, population, pas, ots, audience, impressions, share, avg_index
FROM (
    SELECT *, 'summary' AS section, basis AS item FROM ({post_campaign_report})
    UNION ALL BY NAME SELECT *, 'sites' AS section, site_id AS item, ots_share AS share FROM ({campaign_site_delivery})
    UNION ALL BY NAME SELECT *, 'days' AS section, date::VARCHAR AS item FROM ({campaign_daily_delivery})
    UNION ALL BY NAME SELECT *, 'ages' AS section, gender || ' ' || age_bracket AS item FROM ({campaign_demographics})
    UNION ALL BY NAME SELECT *, 'classes' AS section, segment_column AS item FROM ({campaign_class_profile})
    UNION ALL BY NAME SELECT *, 'affinity' AS section, brand_affinity_category_name AS item FROM ({campaign_affinity})
)
