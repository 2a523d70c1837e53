-- with: _crm
WITH acct AS (SELECT DISTINCT account_id FROM ca WHERE account_id IS NOT NULL),
h AS (SELECT trim(account_id) AS account_id, changed_at, lower(trim(status)) IN ('churned', 'cancelled') AS gone
      FROM account_status_history WHERE trim(status) <> '' AND trim(account_id) IN (SELECT account_id FROM acct)),
m AS (SELECT unnest(generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS s),
state AS (SELECT m.s, h.account_id, arg_max(h.gone, struct_pack(a := h.changed_at, b := h.gone)) AS gone FROM m JOIN h ON h.changed_at < m.s GROUP BY ALL),
obs AS (SELECT a.s, a.account_id, b.gone::INT AS churned FROM state a JOIN state b ON b.account_id = a.account_id AND b.s = a.s + INTERVAL 1 MONTH WHERE NOT a.gone),
e AS (SELECT obs.s, obs.account_id, count(DISTINCT uid) FILTER (WHERE eday >= (obs.s - INTERVAL 30 DAY)::DATE) AS users,
             count(DISTINCT canon) FILTER (WHERE canon <> 'login') AS features, max(ts) AS last_at
      FROM obs JOIN ce ON ce.acct = obs.account_id AND ce.ts < obs.s GROUP BY ALL),
o AS (SELECT obs.s, obs.account_id, count(*) AS n FROM obs JOIN dle ON dle.acct = obs.account_id AND dle.created_at < obs.s AND NOT coalesce(dle.closed_at < obs.s, false) GROUP BY ALL),
p AS (SELECT churned, least(coalesce(users, 0), 5) * 5.0 AS active_users, least(coalesce(features, 0), 6) / 6.0 * 25 AS feature_breadth, CASE WHEN o.n > 0 THEN 25.0 ELSE 0 END AS open_deals,
             CASE WHEN last_at >= obs.s - INTERVAL 7 DAY THEN 25.0 WHEN last_at >= obs.s - INTERVAL 30 DAY THEN 12.0 ELSE 0 END AS recency
      FROM obs LEFT JOIN e ON e.s = obs.s AND e.account_id = obs.account_id LEFT JOIN o ON o.s = obs.s AND o.account_id = obs.account_id),
long AS (UNPIVOT (SELECT churned, active_users::DOUBLE AS active_users, feature_breadth::DOUBLE AS feature_breadth, open_deals::DOUBLE AS open_deals, recency::DOUBLE AS recency,
                         (active_users + feature_breadth + open_deals + recency)::DOUBLE AS total FROM p)
         ON active_users, feature_breadth, open_deals, recency, total INTO NAME signal VALUE points)
SELECT signal, count(*)::BIGINT AS observations, avg(points) FILTER (WHERE churned = 1) AS churned_mean, avg(points) FILTER (WHERE churned = 0) AS retained_mean,
       CASE WHEN min(points) < max(points) AND min(churned) < max(churned) THEN corr(points, churned) END AS correlation
FROM long GROUP BY signal
