-- with: _crm
SELECT * FROM geo_c
