SELECT code, date, sum(population) FILTER (hour <> 25) AS sum_of_hours, sum(population) FILTER (hour = 25) AS day_total,
    sum_of_hours / nullif(day_total, 0) AS factor
FROM total_rows
WHERE code IS NOT NULL AND date IS NOT NULL AND hour BETWEEN 0 AND 25 AND hour <> 24
GROUP BY code, date
