-- with: _funnel_events
SELECT step, step_order, s AS success_users, f AS fail_users, a AS abandon_users, s + f + a AS status_total, d AS distinct_users,
       CASE WHEN s + f + a = 0 THEN NULL ELSE s::DOUBLE / (s + f + a) END AS success_rate,
       CASE WHEN s + f + a = 0 THEN NULL ELSE f::DOUBLE / (s + f + a) END AS fail_rate,
       CASE WHEN s + f + a = 0 THEN NULL ELSE a::DOUBLE / (s + f + a) END AS abandon_rate
FROM (SELECT step, step_order, users_succeeded AS s, users_failed AS f, users_abandoned AS a, users_reached AS d FROM fs)
