-- with: _crm
WITH tr AS (SELECT ca.account_id, ms.* EXCLUDE (account_id) FROM ca LEFT JOIN ms ON ms.account_id = ca.account_id WHERE ca.trial_start_date IS NOT NULL),
n AS (SELECT count(*) AS t FROM tr)
SELECT step, step_order, accounts::BIGINT AS accounts, n.t::BIGINT AS trial_accounts, accounts * 100.0 / nullif(n.t, 0) AS share_pct FROM n, (
  SELECT 'login' AS step, 1 AS step_order, count_if(first_login_at IS NOT NULL) AS accounts FROM tr UNION ALL
  SELECT 'create_deal', 2, count_if(has_created_deal = 1) FROM tr UNION ALL
  SELECT 'log_activity', 3, count_if(has_logged_activity = 1) FROM tr UNION ALL
  SELECT 'move_deal_stage', 4, count_if(has_moved_stage = 1) FROM tr UNION ALL
  SELECT 'enable_automation', 5, count_if(has_enabled_automation = 1) FROM tr)
