-- with: _crm
SELECT ca.segment, count(*)::BIGINT AS activated_accounts, quantile_cont(t.hours_to_first_core_event, 0.5) AS median_hours
FROM ca JOIN timing t ON t.account_id = ca.account_id WHERE t.is_activated_7d = 1 GROUP BY ca.segment
