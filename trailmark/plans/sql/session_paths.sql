-- with: _funnel_events
WITH e AS (SELECT *, lag(step) OVER w AS before, last_value(status) OVER (PARTITION BY user_id, session_id ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_status
           FROM fe WHERE session_id IS NOT NULL WINDOW w AS (PARTITION BY user_id, session_id ORDER BY event_id)),
s AS (SELECT string_agg(step, ' > ' ORDER BY event_id) FILTER (WHERE step IS DISTINCT FROM before) AS path,
             bool_or(step = 'kyc_approved' AND status = 'success') AS approved, any_value(last_status) AS last_status
      FROM e GROUP BY user_id, session_id)
SELECT path, count(*)::BIGINT AS sessions, count(*) * 100.0 / (SELECT count(*) FROM s) AS share_pct,
       count(*) FILTER (WHERE approved)::BIGINT AS approved_sessions, count(*) FILTER (WHERE last_status = 'abandon')::BIGINT AS abandoned_sessions
FROM s GROUP BY path
