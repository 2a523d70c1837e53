-- with: _funnel_events
SELECT step, step_order, users_reached, users_succeeded,
       round_even(users_reached * 100.0 / n * 10, 0) / 10 AS reach_pct,
       round_even(users_succeeded * 100.0 / n * 10, 0) / 10 AS success_pct,
       drop_off,
       CASE WHEN users_reached = 0 THEN NULL ELSE round_even(drop_off * 100.0 / users_reached * 10, 0) / 10 END AS drop_off_pct,
       users_lost
FROM (SELECT fs.*, total.n,
             coalesce(users_reached - lag(users_succeeded) OVER (ORDER BY step_order), 0)::BIGINT AS drop_off,
             (users_reached - lead(users_reached) OVER (ORDER BY step_order))::BIGINT AS users_lost
      FROM fs, total)
