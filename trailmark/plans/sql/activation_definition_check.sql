-- with: _crm
WITH t AS (SELECT account_id, trial_start_date AS s, account_status = 'active' AS won FROM ca CROSS JOIN params WHERE trial_start_date IS NOT NULL AND trial_end_date < as_of),
g AS (SELECT w.d AS window_days, n.k AS min_core_events FROM (VALUES (1), (3), (7), (14)) w(d), (VALUES (1), (3), (5), (10)) n(k)),
m AS (SELECT g.*, t.won, (SELECT count(*) FROM ce WHERE ce.acct = t.account_id AND ce.core = 1 AND ce.ts <= t.s + to_hours(24 * g.window_days)) >= g.min_core_events AS meets FROM g, t)
SELECT g.window_days, g.min_core_events, count(*) FILTER (WHERE meets)::BIGINT AS activated, count(*) FILTER (WHERE meets AND won)::BIGINT AS activated_converted,
       count(*) FILTER (WHERE meets AND won) * 100.0 / nullif(count(*) FILTER (WHERE meets), 0) AS activated_pct,
       count(*) FILTER (WHERE NOT meets)::BIGINT AS others, count(*) FILTER (WHERE NOT meets AND won)::BIGINT AS others_converted,
       count(*) FILTER (WHERE NOT meets AND won) * 100.0 / nullif(count(*) FILTER (WHERE NOT meets), 0) AS others_pct
FROM g LEFT JOIN m USING (window_days, min_core_events) GROUP BY ALL
