-- with: _crm
SELECT * FROM ms
