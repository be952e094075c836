SELECT 'headline_kpis' AS report, year_month AS item, NULL::VARCHAR AS series, ots AS value FROM ({headline_kpis})
UNION ALL SELECT 'post_campaign_report', campaign_id::VARCHAR, NULL, ots FROM ({post_campaign_report})
UNION ALL SELECT 'age_audience', year_month, age_bracket, audience FROM ({age_audience})
UNION ALL SELECT 'class_audience', year_month, segment_column, audience FROM ({class_audience})
UNION ALL SELECT 'affinity_by_category', category, NULL, avg_index FROM ({affinity_by_category})
