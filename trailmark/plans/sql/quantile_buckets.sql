-- with: _funnel_events
WITH ql AS (SELECT quantile_cont(latency_ms, [0.25, 0.5, 0.75]) AS q FROM (SELECT DISTINCT user_id, latency_ms FROM kyc_network WHERE latency_ms IS NOT NULL)),
qu AS (SELECT quantile_cont(upload_speed_mbps, [0.25, 0.5, 0.75]) AS q FROM (SELECT DISTINCT user_id, upload_speed_mbps FROM kyc_network WHERE upload_speed_mbps IS NOT NULL))
SELECT user_id, latency_ms,
       CASE WHEN latency_ms IS NULL THEN NULL WHEN latency_ms <= ql.q[1] THEN 'low' WHEN latency_ms <= ql.q[2] THEN 'mid_low' WHEN latency_ms <= ql.q[3] THEN 'mid_high' ELSE 'high' END AS latency_quartile,
       upload_speed_mbps,
       CASE WHEN upload_speed_mbps IS NULL THEN NULL WHEN upload_speed_mbps <= qu.q[1] THEN 'slow' WHEN upload_speed_mbps <= qu.q[2] THEN 'mid_slow' WHEN upload_speed_mbps <= qu.q[3] THEN 'mid_fast' ELSE 'fast' END AS upload_quartile
FROM kyc_network, ql, qu
