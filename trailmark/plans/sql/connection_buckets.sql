-- with: _funnel_events
SELECT n.user_id, n.latency_ms,
       CASE WHEN latency_ms > -1 AND latency_ms <= 100 THEN 'low_latency' WHEN latency_ms > 100 AND latency_ms <= 200 THEN 'medium_latency' WHEN latency_ms > 200 AND latency_ms <= 1000 THEN 'high_latency' END AS latency_band,
       n.upload_speed_mbps,
       CASE WHEN upload_speed_mbps > -1 AND upload_speed_mbps <= 5 THEN 'slow' WHEN upload_speed_mbps > 5 AND upload_speed_mbps <= 15 THEN 'moderate' WHEN upload_speed_mbps > 15 AND upload_speed_mbps <= 1000 THEN 'fast' END AS upload_band,
       d.camera_quality_score,
       CASE WHEN camera_quality_score > -1 AND camera_quality_score <= 3 THEN 'low' WHEN camera_quality_score > 3 AND camera_quality_score <= 6 THEN 'medium' WHEN camera_quality_score > 6 AND camera_quality_score <= 10 THEN 'high' END AS camera_band
FROM kyc_network n LEFT JOIN (SELECT DISTINCT * FROM kyc_devices) d ON d.user_id = n.user_id
