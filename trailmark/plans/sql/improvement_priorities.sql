-- with: _funnel_events
SELECT *, row_number() OVER (ORDER BY round(expected_gain, 6) DESC NULLS LAST, step_order)::INT AS priority
FROM (SELECT *, lost_users * approved_past / nullif(users_past, 0) AS expected_gain
      FROM (SELECT s.step, s.step_order,
                   (SELECT count(*) FROM le WHERE last_step = s.step)::BIGINT AS lost_users,
                   (SELECT count(*) FROM le WHERE last_step = s.step AND last_status = 'fail')::BIGINT AS lost_after_fail,
                   (SELECT count(*) FROM le WHERE last_step = s.step AND last_status = 'abandon')::BIGINT AS lost_after_abandon,
                   (SELECT first(error_code ORDER BY n DESC, error_code) FROM (SELECT last_step, error_code, count(*) AS n FROM le JOIN ue ON ue.event_id = le.last_event_id
                      WHERE last_status = 'fail' AND error_code IS NOT NULL GROUP BY ALL) c WHERE c.last_step = s.step) AS top_error_code,
                   (SELECT count(DISTINCT user_id) FROM fe WHERE fe.step_order > s.step_order)::BIGINT AS users_past,
                   (SELECT count(DISTINCT fe.user_id) FROM fe JOIN le ON le.user_id = fe.user_id WHERE fe.step_order > s.step_order AND approved = 1)::BIGINT AS approved_past
            FROM steps s WHERE s.step <> 'kyc_approved'))
