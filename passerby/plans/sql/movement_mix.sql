SELECT CASE segment WHEN 'Car_City' THEN 'Car (city)' WHEN 'Car_Highway' THEN 'Car (highway)' ELSE segment END
        AS travel_mode,
    sum(population) AS population, sum(population) / nullif(sum(sum(population)) OVER (), 0) AS share
FROM segment_rows
WHERE axis = 'movement' AND hour <> 25
GROUP BY segment
