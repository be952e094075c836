WITH days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date
    FROM (
        SELECT make_date(year(min(date)), 1, 1) AS first_day, make_date(year(max(date)), 12, 31) AS last_day
        FROM footfall
    )
)
SELECT date, year(date)::INT AS year, 'Qtr ' || quarter(date) AS quarter, month(date)::INT AS month_number,
    monthname(date) AS month_name, strftime(date, '%Y-%m') AS year_month, strftime(date, '%m - %Y') AS month_year,
    day(date)::INT AS day, isodow(date)::INT AS weekday_number, dayname(date) AS weekday_name,
    if(isodow(date) > 5, 'Weekend', 'Weekday') AS day_type,
    (count(*) FILTER (isodow(date) = 1 OR dayofyear(date) = 1) OVER (PARTITION BY year(date) ORDER BY date))::INT
        AS week_of_year,
    date_trunc('week', date)::DATE AS week_start
FROM days
