-- with: _funnel_events
SELECT fs.step AS drop_step, fs.step_order, coalesce(d.n, 0)::BIGINT AS drop_users, fs.users_reached AS users_reached_step,
       CASE WHEN fs.users_reached = 0 THEN NULL ELSE coalesce(d.n, 0)::DOUBLE / fs.users_reached END AS drop_rate
FROM fs LEFT JOIN (SELECT last_step, count(*) AS n FROM le WHERE approved = 0 GROUP BY last_step) d ON d.last_step = fs.step
WHERE fs.step <> 'kyc_approved'
