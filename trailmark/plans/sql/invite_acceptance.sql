-- with: _crm
SELECT ca.segment, count(*)::BIGINT AS invited_users, count_if(lower(nullif(trim(u.user_status), '')) = 'active')::BIGINT AS accepted_users,
       count_if(lower(nullif(trim(u.user_status), '')) = 'active') * 100.0 / count(*) AS acceptance_pct
FROM usr u JOIN ca ON ca.account_id = nullif(trim(u.account_id), '') GROUP BY ca.segment
