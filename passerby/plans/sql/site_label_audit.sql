SELECT 'missing_label' AS issue, site_id, display_name AS name, NULL::BIGINT AS sum_campaigns_2025
FROM sites ANTI JOIN first_labels USING (site_id)
UNION ALL
SELECT 'orphan_label', site_id, display, sum_campaigns_2025
FROM first_labels ANTI JOIN sites USING (site_id)
