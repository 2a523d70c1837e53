-- with: _funnel_events
SELECT step, step_order, outcome, users, users / 1000.0 AS users_thousands FROM (
  SELECT step, step_order, 'reached' AS outcome, users_reached AS users FROM fs UNION ALL
  SELECT step, step_order, 'succeeded', users_succeeded FROM fs UNION ALL
  SELECT step, step_order, 'failed', users_failed FROM fs UNION ALL
  SELECT step, step_order, 'abandoned', users_abandoned FROM fs)
