-- with: _funnel_events
SELECT check_name, v::BIGINT AS violations, v = 0 AS passed FROM (
  SELECT 'users_without_events' AS check_name, (SELECT count(DISTINCT user_id) FROM kyc_users WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM kyc_events WHERE user_id IS NOT NULL)) AS v UNION ALL
  SELECT 'event_users_without_user', (SELECT count(DISTINCT user_id) FROM kyc_events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM kyc_users WHERE user_id IS NOT NULL)) UNION ALL
  SELECT 'event_sessions_without_session', (SELECT count(DISTINCT session_id) FROM kyc_events WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM kyc_sessions WHERE session_id IS NOT NULL)) UNION ALL
  SELECT 'session_users_without_user', (SELECT count(DISTINCT user_id) FROM kyc_sessions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM kyc_users WHERE user_id IS NOT NULL)) UNION ALL
  SELECT 'users_without_sessions', (SELECT count(DISTINCT user_id) FROM kyc_users WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM kyc_sessions WHERE user_id IS NOT NULL)))
