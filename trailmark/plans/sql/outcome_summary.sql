-- with: _funnel_events
SELECT total.n::BIGINT AS total_users,
       count_if(last_step = 'kyc_approved')::BIGINT AS completed_users, count_if(last_step = 'kyc_approved') * 100.0 / total.n AS completed_pct,
       count_if(last_status = 'fail')::BIGINT AS failed_users, count_if(last_status = 'fail') * 100.0 / total.n AS failed_pct,
       count_if(last_status = 'abandon')::BIGINT AS abandoned_users, count_if(last_status = 'abandon') * 100.0 / total.n AS abandoned_pct
FROM le, total GROUP BY total.n
