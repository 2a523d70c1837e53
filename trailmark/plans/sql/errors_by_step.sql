-- with: _funnel_events
SELECT step, error_code, count(*)::BIGINT AS events FROM fe WHERE status = 'fail' AND error_code IS NOT NULL GROUP BY step, error_code
