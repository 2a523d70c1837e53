-- with: _crm
SELECT CASE WHEN g.country_code IS NULL THEN 'Unknown' ELSE g.sales_region END AS sales_region, st AS status, count(*)::BIGINT AS deals, sum(amount_eur)::DECIMAL(28,2) AS value_eur
FROM dle LEFT JOIN geo_c g ON g.country_code = dle.cc GROUP BY 1, 2
