-- with: _crm
WITH a AS (SELECT account_id, CAST(created_at AS DATE) AS cd, strftime(created_at, '%Y-%m') AS cohort_month FROM ca WHERE created_at IS NOT NULL),
w AS (SELECT DISTINCT a.account_id, a.cohort_month, floor(date_diff('day', a.cd, ce.eday) / 7)::INT AS week_number
      FROM ce JOIN a ON a.account_id = ce.acct WHERE ce.eday IS NOT NULL),
sz AS (SELECT cohort_month, count(*) AS n FROM a GROUP BY 1)
SELECT w.cohort_month, w.week_number, count(*)::BIGINT AS active_accounts, max(sz.n)::BIGINT AS cohort_accounts, count(*) * 100.0 / max(sz.n) AS retention_pct
FROM w JOIN sz ON sz.cohort_month = w.cohort_month WHERE w.week_number >= 0 GROUP BY w.cohort_month, w.week_number
