-- with: _crm
SELECT ca.segment, sum(s.users_provisioned)::BIGINT AS users_provisioned, sum(s.active_users_30d)::BIGINT AS active_users_30d,
       sum(s.active_users_30d) * 100.0 / nullif(sum(s.users_provisioned), 0) AS utilisation_pct
FROM seats s JOIN ca ON ca.account_id = s.account_id GROUP BY ca.segment
