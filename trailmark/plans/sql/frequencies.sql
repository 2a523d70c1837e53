-- with: _funnel_events
WITH v AS (SELECT 'kyc_users' AS table_name, 'country' AS column_name, country AS value FROM kyc_users UNION ALL
           SELECT 'kyc_users', 'acquisition_source', acquisition_source FROM kyc_users UNION ALL
           SELECT 'kyc_devices', 'device_type', device_type FROM kyc_devices UNION ALL
           SELECT 'kyc_devices', 'os', os FROM kyc_devices UNION ALL
           SELECT 'kyc_network', 'network_type', network_type FROM kyc_network UNION ALL
           SELECT 'kyc_events', 'status', status FROM kyc_events UNION ALL
           SELECT 'kyc_events', 'kyc_step', kyc_step FROM kyc_events UNION ALL
           SELECT 'kyc_events', 'error_code', error_code FROM kyc_events UNION ALL
           SELECT 'kyc_events', 'retry_count', CAST(retry_count AS VARCHAR) FROM kyc_events)
SELECT table_name, column_name, value, count(*)::BIGINT AS count, count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share_pct
FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3
