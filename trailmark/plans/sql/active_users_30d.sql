-- with: _crm
SELECT * FROM au
