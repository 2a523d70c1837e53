-- with: _funnel_events
SELECT count(*)::BIGINT AS approved_users, avg(n) AS mean_events_to_approval, avg(secs) AS mean_seconds_to_approval,
       quantile_cont(secs, 0.5) AS median_seconds_to_approval
FROM (SELECT fe.user_id, count(*) AS n, sum(coalesce(duration_seconds, 0)) AS secs
      FROM fe JOIN (SELECT user_id, min(event_id) AS first_ok FROM fe WHERE step = 'kyc_approved' AND status = 'success' GROUP BY user_id) a
           ON a.user_id = fe.user_id AND fe.event_id <= a.first_ok
      GROUP BY fe.user_id)
