-- with: _crm
SELECT * FROM score
