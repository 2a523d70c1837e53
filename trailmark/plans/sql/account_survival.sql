-- with: _crm
SELECT segment, is_activated_7d, lifetime_days, at_risk, churned, 100 * product(1 - churned / at_risk) OVER (PARTITION BY segment, is_activated_7d ORDER BY lifetime_days) AS survival_pct
FROM (SELECT segment, is_activated_7d, days AS lifetime_days, count(died)::BIGINT AS churned,
             (sum(count(*)) OVER (PARTITION BY segment, is_activated_7d ORDER BY days DESC))::BIGINT AS at_risk
      FROM (SELECT ca.segment, timing.is_activated_7d, l.died, ((epoch_us(coalesce(died, as_of)) - epoch_us(born)) // 86400000000)::INT AS days
            FROM ca JOIN timing ON timing.account_id = ca.account_id
            JOIN (SELECT trim(account_id) AS account_id, min(changed_at) AS born, min(changed_at) FILTER (WHERE lower(trim(status)) IN ('churned', 'cancelled')) AS died
                  FROM account_status_history, params WHERE changed_at < as_of AND trim(status) <> '' GROUP BY 1) l ON l.account_id = ca.account_id, params)
      GROUP BY 1, 2, 3)
WHERE churned > 0
