SELECT code, segment AS visitation, sum(population) AS population,
    sum(population) / nullif(sum(sum(population)) OVER (PARTITION BY code), 0) AS share
FROM segment_rows
WHERE axis = 'visitation' AND hour <> 25 AND code IS NOT NULL
GROUP BY code, segment
