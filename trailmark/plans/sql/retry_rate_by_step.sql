-- with: _funnel_events
SELECT s.step, s.step_order, count(fe.event_id)::BIGINT AS events, count_if(fe.retry_count > 0)::BIGINT AS retry_events,
       CASE WHEN count(fe.event_id) = 0 THEN NULL ELSE count_if(fe.retry_count > 0) * 100.0 / count(fe.event_id) END AS retry_rate_pct,
       avg(fe.retry_count) AS mean_retries
FROM steps s LEFT JOIN fe ON fe.step = s.step GROUP BY s.step, s.step_order
