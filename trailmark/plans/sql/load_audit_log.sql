-- with: _crm
SELECT table_name, batch_id, source_file, count(*)::BIGINT AS rows_loaded, min(loaded_at) AS load_started_at, max(loaded_at) AS load_completed_at, 'SUCCESS' AS load_status
FROM (SELECT 'geography' AS table_name, batch_id, source_file, loaded_at FROM geography UNION ALL
      SELECT 'accounts', batch_id, source_file, loaded_at FROM accounts UNION ALL
      SELECT 'crm_users', batch_id, source_file, loaded_at FROM crm_users UNION ALL
      SELECT 'deals', batch_id, source_file, loaded_at FROM deals UNION ALL
      SELECT 'product_events', batch_id, source_file, loaded_at FROM product_events)
GROUP BY table_name, batch_id, source_file
