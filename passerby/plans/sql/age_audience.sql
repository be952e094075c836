SELECT year_month, age_bracket, gender, sum(people) AS audience,
    sum(people) / nullif(sum(sum(people)) OVER (PARTITION BY year_month), 0) AS share
FROM age_footfall
WHERE known_site AND people IS NOT NULL
GROUP BY year_month, age_bracket, gender
