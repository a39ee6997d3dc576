SELECT d::DATE AS date_day, year(d)::INT AS date_year, month(d)::INT AS date_month,
       day(d)::INT AS date_day_of_month, quarter(d)::INT AS date_quarter, dayofweek(d)::INT + 1 AS date_day_of_week,
       strftime(d, '%U')::INT AS date_week, date_trunc('month', d)::DATE AS date_month_start,
       date_trunc('quarter', d)::DATE AS date_quarter_start, date_trunc('year', d)::DATE AS date_year_start
FROM range(DATE '2023-01-01', DATE '2024-09-30', INTERVAL 1 DAY) AS days(d)
