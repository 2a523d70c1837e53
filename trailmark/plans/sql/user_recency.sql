-- with: _crm
SELECT nullif(trim(user_id), '') AS user_id, round(d)::BIGINT AS days_since_last_seen,
       CASE WHEN d IS NULL THEN 'Never' WHEN d <= 7 THEN 'Active (0-7d)' WHEN d <= 14 THEN 'Recent (8-14d)' WHEN d <= 30 THEN 'Fading (15-30d)' ELSE 'Dormant (30d+)' END AS recency_band
FROM (SELECT user_id, (epoch_us(as_of) - epoch_us(last_seen_at)) / 86400000000.0 AS d FROM usr, params)
