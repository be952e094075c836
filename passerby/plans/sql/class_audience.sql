SELECT year_month, breakdown, segment_column, sum(people) AS audience,
    sum(people) / nullif(sum(sum(people)) OVER (PARTITION BY year_month, breakdown), 0) AS share
FROM class_footfall
GROUP BY year_month, breakdown, segment_column
