-- with: _funnel_events
SELECT step, step_order, users_reached, users_succeeded, users_failed, users_abandoned FROM fs
