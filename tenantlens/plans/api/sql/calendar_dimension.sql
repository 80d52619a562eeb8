WITH covered AS (
    SELECT min(time_generated)::DATE AS earliest, max(time_generated)::DATE AS latest FROM api_calls
), days AS (
    SELECT *, unnest(generate_series(make_date(year(earliest), 1, 1),
                                     make_date(year(latest), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM covered
)
SELECT d AS calendar_date, year(d) AS year, quarter(d) AS quarter, month(d) AS month,
       monthname(d) AS month_name, day(d) AS day, isodow(d) AS day_of_week, dayname(d) AS day_name,
       isodow(d) >= 6 AS is_weekend, strftime(d, '%Y-%m') AS year_month,
       year(d) || '-Q' || quarter(d) AS year_quarter, d BETWEEN earliest AND latest AS in_data_range
FROM days
