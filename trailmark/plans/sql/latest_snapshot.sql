-- with: _crm
SELECT * FROM acc
