-- with: _funnel_events
SELECT step, step_order, users_reached, users_reached / 1000.0 AS users_thousands FROM fs
