-- with: _funnel_events
SELECT 'kyc_devices' AS table_name, (SELECT count(*) FROM kyc_devices)::BIGINT AS row_count, 5 AS column_count UNION ALL
SELECT 'kyc_events', (SELECT count(*) FROM kyc_events), 8 UNION ALL SELECT 'kyc_network', (SELECT count(*) FROM kyc_network), 5 UNION ALL
SELECT 'kyc_sessions', (SELECT count(*) FROM kyc_sessions), 4 UNION ALL SELECT 'kyc_users', (SELECT count(*) FROM kyc_users), 6
