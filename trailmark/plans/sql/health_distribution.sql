-- with: _crm
SELECT health_band, count(*)::BIGINT AS accounts, count(*) * 100.0 / (SELECT count(*) FROM health) AS share_pct, avg(engagement_score) AS mean_engagement_score
FROM health GROUP BY health_band
