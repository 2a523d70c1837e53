-- with: _funnel_events
WITH st(status) AS (VALUES ('success'),('fail'),('abandon')),
c AS (SELECT s.step, s.step_order, st.status, (SELECT count(*) FROM fe WHERE fe.step = s.step AND fe.status = st.status)::BIGINT AS events FROM steps s, st)
SELECT step, step_order, status, events,
       CASE WHEN sum(events) OVER (PARTITION BY step) = 0 THEN NULL ELSE events * 100.0 / sum(events) OVER (PARTITION BY step) END AS share_pct FROM c
