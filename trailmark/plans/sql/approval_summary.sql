-- with: _funnel_events
SELECT count(*)::BIGINT AS users_with_events, sum(approved)::BIGINT AS approved_users, sum(approved)::DOUBLE / count(*) AS approval_rate FROM le
