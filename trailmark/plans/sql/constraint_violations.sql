-- with: _crm
WITH k AS (SELECT 'accounts' AS table_name, 'account_id' AS column_name, nullif(trim(account_id), '') AS v FROM acc UNION ALL
           SELECT 'crm_users', 'user_id', nullif(trim(user_id), '') FROM usr UNION ALL
           SELECT 'deals', 'deal_id', nullif(trim(deal_id), '') FROM dl UNION ALL
           SELECT 'product_events', 'event_id', nullif(trim(event_id), '') FROM ev UNION ALL
           SELECT 'kyc_users', 'user_id', user_id FROM kyc_users UNION ALL
           SELECT 'kyc_sessions', 'session_id', session_id FROM kyc_sessions UNION ALL
           SELECT 'kyc_events', 'event_id', CAST(event_id AS VARCHAR) FROM kyc_events)
SELECT table_name, column_name, 'unique' AS rule, (SELECT count(*) FROM (SELECT v FROM k k2 WHERE k2.table_name = k.table_name AND v IS NOT NULL GROUP BY v HAVING count(*) > 1))::BIGINT AS violations
FROM k GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'not_null', count_if(v IS NULL OR trim(v) = '')::BIGINT FROM k GROUP BY 1, 2
