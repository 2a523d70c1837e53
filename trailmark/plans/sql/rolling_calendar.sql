-- with: _crm
WITH r AS (SELECT max(CAST(event_timestamp AS DATE)) + 1 AS a FROM product_events),
b AS (SELECT make_date(year(a)::INT - 2, month(a)::INT, 1) + (day(a)::INT - 1) AS s, make_date(year(a)::INT + 1, month(a)::INT, 1) + (day(a)::INT - 1) AS e FROM r),
days AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS d, s FROM b)
SELECT d AS date, year(d)::INT AS year, (year(d) - year(s) + 1)::INT AS year_index, 'Q' || quarter(d)::VARCHAR AS quarter, month(d)::INT AS month_number,
       strftime(d, '%b') AS month_short, strftime(d, '%Y-%m') AS year_month, (year(d) * 100 + month(d))::INT AS year_month_key,
       ((year(d) * 12 + month(d)) - (year(s) * 12 + month(s)) + 1)::INT AS month_index, day(d)::INT AS day_of_month, isodow(d)::INT AS weekday_number,
       strftime(d, '%a') AS weekday_short, isodow(d) >= 6 AS is_weekend, CAST(d - (isodow(d)::INT - 1) AS DATE) AS week_start,
       CAST(d - (isodow(d)::INT - 1) + 6 AS DATE) AS week_end, weekofyear(d)::INT AS iso_week, isoyear(d)::INT AS iso_year,
       isoyear(d)::VARCHAR || '-W' || lpad(weekofyear(d)::VARCHAR, 2, '0') AS iso_week_label, (isoyear(d) * 100 + weekofyear(d))::INT AS iso_week_key,
       (date_diff('day', CAST(s - (isodow(s)::INT - 1) AS DATE), CAST(d - (isodow(d)::INT - 1) AS DATE)) / 7 + 1)::INT AS week_index
FROM days
