-- with: _crm
SELECT o.owner_user_id, nullif(trim(u.full_name), '') AS full_name, CASE WHEN u.user_id IS NOT NULL THEN coalesce(lower(nullif(trim(u.job_role), '')), 'unknown') END AS job_role,
       nullif(trim(u.account_id), '') AS account_id, deals, won, lost, won * 100.0 / nullif(won + lost, 0) AS win_rate_pct,
       won_value_eur, avg_deal_value_eur, open_value_eur, avg_days_to_close
FROM (SELECT nullif(trim(owner_user_id), '') AS owner_user_id, count(*)::BIGINT AS deals, (count(*) FILTER (WHERE st = 'won'))::BIGINT AS won, (count(*) FILTER (WHERE st = 'lost'))::BIGINT AS lost,
             (sum(amount_eur) FILTER (WHERE st = 'won'))::DECIMAL(28,2) AS won_value_eur, avg(amount_eur::DOUBLE) FILTER (WHERE st = 'won') AS avg_deal_value_eur,
             (sum(amount_eur) FILTER (WHERE st = 'open'))::DECIMAL(28,2) AS open_value_eur,
             avg(round((epoch_us(closed_at) - epoch_us(created_at)) / 86400000000.0)) FILTER (WHERE st IN ('won', 'lost')) AS avg_days_to_close
      FROM dle GROUP BY 1) o LEFT JOIN usr u ON trim(u.user_id) = o.owner_user_id
