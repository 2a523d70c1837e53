WITH acc AS (SELECT DISTINCT trim(account_id) AS account_id FROM accounts WHERE batch_id = (SELECT max(batch_id) FROM accounts)),
h AS (SELECT trim(account_id) AS account_id, changed_at, lower(trim(status)) IN ('churned', 'cancelled') AS gone
      FROM account_status_history WHERE trim(status) <> '' AND trim(account_id) IN (SELECT account_id FROM acc)),
m AS (SELECT unnest(generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS s),
state AS (SELECT s, account_id, gone
          FROM (SELECT m.s, h.account_id, h.gone, row_number() OVER (PARTITION BY m.s, h.account_id ORDER BY h.changed_at DESC, h.gone DESC) AS rn
                FROM m JOIN h ON h.changed_at < m.s) WHERE rn = 1),
counts AS (SELECT a.s, count(*) AS active, count(*) FILTER (WHERE b.gone) AS churned
           FROM state a JOIN state b ON b.account_id = a.account_id AND b.s = a.s + INTERVAL 1 MONTH WHERE NOT a.gone GROUP BY a.s)
SELECT strftime(m.s, '%Y-%m') AS year_month, coalesce(active, 0)::BIGINT AS active_at_start, coalesce(churned, 0)::BIGINT AS churned_in_month,
       churned * 100.0 / nullif(active, 0) AS churn_rate_pct
FROM m LEFT JOIN counts ON counts.s = m.s WHERE m.s < TIMESTAMP '2026-07-01'
