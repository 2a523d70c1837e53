-- with: _crm
SELECT row_number() OVER (ORDER BY engagement_score, days_idle DESC NULLS FIRST, account_id)::INT AS risk_rank, account_id, engagement_score, days_idle, health_band
FROM (SELECT h.account_id, h.engagement_score, h.health_band, round((epoch_us(as_of) - epoch_us(ms.last_event_at)) / 86400000000.0)::BIGINT AS days_idle
      FROM health h CROSS JOIN params LEFT JOIN ms ON ms.account_id = h.account_id WHERE h.health_band <> 'Churned')
ORDER BY risk_rank LIMIT 20
