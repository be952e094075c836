SELECT brand_affinity_category_name, code,
    rank() OVER (PARTITION BY brand_affinity_category_name ORDER BY round(avg(brand_affinity_index), 6) DESC)::INT
        AS position,
    avg(brand_affinity_index) AS avg_index, count(*) AS row_count
FROM affinity SEMI JOIN sites ON site_id = code
WHERE is_default = 1 AND brand_affinity_index IS NOT NULL AND brand_affinity_category_name IS NOT NULL
GROUP BY brand_affinity_category_name, code
QUALIFY position <= 20
