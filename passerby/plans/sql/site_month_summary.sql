SELECT code, year_month, population, pas, ots, audience, avg_index
FROM ({stream_site_month_kpis})
LEFT JOIN (SELECT code, year_month, sum(people) AS audience FROM age_footfall GROUP BY ALL) USING (code, year_month)
LEFT JOIN (SELECT code, year_month, avg(brand_affinity_index) AS avg_index FROM affinity GROUP BY ALL)
    USING (code, year_month)
