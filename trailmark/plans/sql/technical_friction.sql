-- with: _funnel_events
WITH j AS (SELECT lower(trim(e.status)) = 'fail' AS f, n.network_type, d.camera_quality_score AS cam, n.latency_ms AS lat, n.upload_speed_mbps AS up
           FROM ue e LEFT JOIN (SELECT DISTINCT * FROM kyc_devices) d ON d.user_id = e.user_id LEFT JOIN (SELECT DISTINCT * FROM kyc_network) n ON n.user_id = e.user_id
           WHERE lower(trim(e.kyc_step)) IN ('document_upload', 'document_validation', 'selfie_capture', 'face_match')),
l AS (SELECT f, 'network_type' AS dimension, network_type AS value FROM j UNION ALL
      SELECT f, 'camera_band', CASE WHEN cam > -1 AND cam <= 3 THEN 'low' WHEN cam > 3 AND cam <= 6 THEN 'medium' WHEN cam > 6 AND cam <= 10 THEN 'high' END FROM j UNION ALL
      SELECT f, 'latency_band', CASE WHEN lat > -1 AND lat <= 100 THEN 'low_latency' WHEN lat > 100 AND lat <= 200 THEN 'medium_latency' WHEN lat > 200 AND lat <= 1000 THEN 'high_latency' END FROM j UNION ALL
      SELECT f, 'upload_band', CASE WHEN up > -1 AND up <= 5 THEN 'slow' WHEN up > 5 AND up <= 15 THEN 'moderate' WHEN up > 15 AND up <= 1000 THEN 'fast' END FROM j)
SELECT dimension, value, count(*)::BIGINT AS events, count_if(f)::BIGINT AS fail_events, count_if(f) * 100.0 / count(*) AS fail_pct FROM l WHERE value IS NOT NULL GROUP BY 1, 2
