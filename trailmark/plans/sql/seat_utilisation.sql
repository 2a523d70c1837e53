-- with: _crm
SELECT * FROM seats
