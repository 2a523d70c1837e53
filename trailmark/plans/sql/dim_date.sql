-- with: _crm
WITH b AS (SELECT least(DATE '2019-01-01', make_date(year(min(d))::INT, 1, 1)) AS s, greatest(DATE '2030-12-31', make_date(year(max(d))::INT, 12, 31)) AS e FROM (
             SELECT CAST(event_date AS DATE) AS d FROM product_events UNION ALL SELECT CAST(event_timestamp AS DATE) FROM product_events
             UNION ALL SELECT CAST(created_at AS DATE) FROM deals UNION ALL SELECT CAST(closed_at AS DATE) FROM deals)),
days AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS d FROM b)
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_key, d AS full_date, isodow(d)::INT AS day_of_week, dayname(d) AS day_name,
       day(d)::INT AS day_of_month, weekofyear(d)::INT AS iso_week, isoyear(d)::VARCHAR || '-' || lpad(weekofyear(d)::VARCHAR, 2, '0') AS iso_week_label,
       month(d)::INT AS month_number, monthname(d) AS month_name, strftime(d, '%Y-%m') AS month_label, quarter(d)::INT AS quarter_number,
       year(d)::VARCHAR || '-Q' || quarter(d)::VARCHAR AS quarter_label, year(d)::INT AS year_number,
       CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend, CASE WHEN isodow(d) < 6 THEN 1 ELSE 0 END AS is_weekday,
       year(d)::INT AS fiscal_year, quarter(d)::INT AS fiscal_quarter
FROM days
