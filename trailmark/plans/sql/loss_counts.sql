-- with: _funnel_events
SELECT s.step, s.step_order, count_if(fe.status = 'fail')::BIGINT AS fail_events, count_if(fe.status = 'abandon')::BIGINT AS abandon_events
FROM steps s LEFT JOIN fe ON fe.step = s.step GROUP BY s.step, s.step_order
