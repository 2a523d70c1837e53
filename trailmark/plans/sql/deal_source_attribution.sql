-- with: _crm
SELECT src AS source_system, count(*)::BIGINT AS deals, count_if(st = 'won')::BIGINT AS won, count_if(st = 'lost')::BIGINT AS lost,
       count_if(st = 'won') * 100.0 / nullif(count_if(st = 'won') + count_if(st = 'lost'), 0) AS win_rate_pct,
       count_if(st = 'won' AND amount_eur IS NOT NULL)::BIGINT AS valued_won_deals, avg(amount_eur) FILTER (WHERE st = 'won')::DOUBLE AS avg_won_value_eur
FROM dle GROUP BY src
