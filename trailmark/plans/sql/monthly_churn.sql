-- with: _crm
WITH last AS (SELECT acct, max(ts) AS l FROM ce WHERE acct IS NOT NULL GROUP BY acct),
a AS (SELECT ca.account_id, ca.created_at, ca.account_status IN ('churned', 'cancelled') AS churned,
             CASE WHEN ca.account_status IN ('churned', 'cancelled') THEN coalesce(last.l, ca.created_at) END AS churn_at
      FROM ca LEFT JOIN last ON last.acct = ca.account_id),
months AS (SELECT unnest(generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) AS s)
SELECT strftime(s, '%Y-%m') AS year_month,
       (SELECT count(*) FROM a WHERE created_at < s AND NOT coalesce(churned AND churn_at < s, false))::BIGINT AS active_at_start,
       (SELECT count(*) FROM a WHERE churned AND churn_at >= s AND churn_at < s + INTERVAL 1 MONTH)::BIGINT AS churned_in_month,
       (SELECT count(*) FROM a WHERE churned AND churn_at >= s AND churn_at < s + INTERVAL 1 MONTH) * 100.0
         / nullif((SELECT count(*) FROM a WHERE created_at < s AND NOT coalesce(churned AND churn_at < s, false)), 0) AS churn_rate_pct
FROM months
