-- with: _funnel_events
SELECT le.last_step AS step, s.step_order, count(*)::BIGINT AS users, round_even(count(*) * 100.0 / max(total.n) * 10, 0) / 10 AS pct_of_all_users
FROM le JOIN steps s ON s.step = le.last_step, total WHERE le.approved = 0 GROUP BY le.last_step, s.step_order
