-- with: _crm
SELECT * FROM da
