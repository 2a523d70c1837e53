-- with: _crm
WITH m AS (SELECT date_trunc('month', created_at) AS mon, count(*) AS n FROM ca WHERE created_at IS NOT NULL GROUP BY 1),
sp AS (SELECT unnest(generate_series((SELECT min(mon) FROM m), (SELECT max(mon) FROM m), INTERVAL 1 MONTH)) AS mon),
j AS (SELECT sp.mon, coalesce(m.n, 0)::BIGINT AS new_accounts FROM sp LEFT JOIN m ON m.mon = sp.mon)
SELECT strftime(mon, '%Y-%m') AS year_month, new_accounts, lag(new_accounts) OVER (ORDER BY mon) AS prev_accounts,
       (new_accounts - lag(new_accounts) OVER (ORDER BY mon)) * 100.0 / nullif(lag(new_accounts) OVER (ORDER BY mon), 0) AS pct_change
FROM j
