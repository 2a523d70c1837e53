-- with: _crm
SELECT country_code, country_name, region, market, currency, sales_region FROM geo_c
UNION ALL SELECT 'ZZ', 'Unknown', 'Unknown', 'Unknown', 'EUR', 'Unknown' WHERE NOT EXISTS (SELECT 1 FROM geo_c WHERE country_code = 'ZZ')
