-- with: _funnel_events
WITH j AS (SELECT le.approved, u.country, u.acquisition_source, d.device_type, d.os, n.network_type FROM le
           LEFT JOIN (SELECT DISTINCT * FROM kyc_users) u ON u.user_id = le.user_id LEFT JOIN (SELECT DISTINCT * FROM kyc_devices) d ON d.user_id = le.user_id
           LEFT JOIN (SELECT DISTINCT * FROM kyc_network) n ON n.user_id = le.user_id),
l AS (SELECT 'country' AS dimension, country AS value, approved FROM j UNION ALL SELECT 'acquisition_source', acquisition_source, approved FROM j UNION ALL
      SELECT 'device_type', device_type, approved FROM j UNION ALL SELECT 'os', os, approved FROM j UNION ALL SELECT 'network_type', network_type, approved FROM j)
SELECT dimension, value, count(*)::BIGINT AS users, sum(approved)::BIGINT AS approved, sum(approved)::DOUBLE / count(*) AS approval_rate FROM l WHERE value IS NOT NULL GROUP BY 1, 2
