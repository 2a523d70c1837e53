-- with: _crm
SELECT ca.segment, count_if(ca.trial_start_date IS NOT NULL)::BIGINT AS trial_accounts, count_if(t.is_activated_7d = 1)::BIGINT AS activated_7d,
       count_if(t.is_activated_7d = 1) * 100.0 / nullif(count_if(ca.trial_start_date IS NOT NULL), 0) AS activation_rate_pct
FROM ca JOIN timing t ON t.account_id IS NOT DISTINCT FROM ca.account_id GROUP BY ca.segment
