-- with: _crm
SELECT pipe AS pipeline_id, count(*)::BIGINT AS closed_deals, avg(round((epoch_us(closed_at) - epoch_us(created_at)) / 86400000000.0)) AS avg_days_to_close
FROM dle WHERE st IN ('won', 'lost') AND closed_at IS NOT NULL AND created_at IS NOT NULL GROUP BY pipe
