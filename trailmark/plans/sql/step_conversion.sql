-- with: _funnel_events
SELECT a.step AS from_step, b.step AS to_step, a.users_succeeded AS succeeded_from, b.users_reached AS reached_to,
       CASE WHEN a.users_succeeded = 0 THEN NULL ELSE round_even(b.users_reached * 100.0 / a.users_succeeded * 10, 0) / 10 END AS conversion_pct
FROM fs a JOIN fs b ON b.step_order = a.step_order + 1
