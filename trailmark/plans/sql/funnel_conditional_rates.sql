-- with: _funnel_events
SELECT step, step_order,
       CASE WHEN first_reached = 0 THEN NULL ELSE users_reached::DOUBLE / first_reached END AS reach_from_start,
       CASE WHEN users_reached = 0 THEN NULL ELSE users_succeeded::DOUBLE / users_reached END AS success_given_reach
FROM (SELECT fs.*, (SELECT users_reached FROM fs WHERE step_order = 1) AS first_reached FROM fs)
