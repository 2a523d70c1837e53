-- with: _funnel_events
WITH k AS (SELECT DISTINCT 'kyc_users' AS t, user_id FROM kyc_users WHERE user_id IS NOT NULL UNION ALL SELECT DISTINCT 'kyc_devices', user_id FROM kyc_devices WHERE user_id IS NOT NULL
           UNION ALL SELECT DISTINCT 'kyc_network', user_id FROM kyc_network WHERE user_id IS NOT NULL UNION ALL SELECT DISTINCT 'kyc_sessions', user_id FROM kyc_sessions WHERE user_id IS NOT NULL
           UNION ALL SELECT DISTINCT 'kyc_events', user_id FROM kyc_events WHERE user_id IS NOT NULL)
SELECT t AS table_name, count(*)::BIGINT AS distinct_keys FROM k GROUP BY t
UNION ALL SELECT 'all_tables', count(*)::BIGINT FROM (SELECT user_id FROM k GROUP BY user_id HAVING count(DISTINCT t) = 5)
