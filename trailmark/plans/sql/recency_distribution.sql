-- with: _crm
WITH b(recency_band) AS (VALUES ('Never'), ('Active (0-7d)'), ('Recent (8-14d)'), ('Fading (15-30d)'), ('Dormant (30d+)')),
u AS (SELECT CASE WHEN d IS NULL THEN 'Never' WHEN d <= 7 THEN 'Active (0-7d)' WHEN d <= 14 THEN 'Recent (8-14d)' WHEN d <= 30 THEN 'Fading (15-30d)' ELSE 'Dormant (30d+)' END AS band
      FROM (SELECT (epoch_us(as_of) - epoch_us(last_seen_at)) / 86400000000.0 AS d FROM usr, params))
SELECT b.recency_band, (SELECT count(*) FROM u WHERE band = b.recency_band)::BIGINT AS users,
       (SELECT count(*) FROM u WHERE band = b.recency_band) * 100.0 / (SELECT count(*) FROM u) AS share_pct FROM b
