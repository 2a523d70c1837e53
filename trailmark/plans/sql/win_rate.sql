-- with: _crm
SELECT pipe AS pipeline_id, count_if(st = 'won')::BIGINT AS won, count_if(st = 'lost')::BIGINT AS lost,
       count_if(st = 'won') * 100.0 / nullif(count_if(st = 'won') + count_if(st = 'lost'), 0) AS win_rate_pct
FROM dle GROUP BY pipe
