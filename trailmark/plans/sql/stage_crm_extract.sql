-- with: _crm
SELECT * FROM accounts WHERE batch_id IS NOT NULL AND loaded_at IS NOT NULL
