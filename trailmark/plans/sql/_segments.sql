-- shared prefix: completion rows per segment dimension
WITH seg AS (SELECT le.user_id, le.approved, u.country, u.acquisition_source,
                    CASE WHEN u.age > 17 AND u.age <= 24 THEN '18-24' WHEN u.age > 24 AND u.age <= 34 THEN '25-34' WHEN u.age > 34 AND u.age <= 44 THEN '35-44'
                         WHEN u.age > 44 AND u.age <= 54 THEN '45-54' WHEN u.age > 54 AND u.age <= 64 THEN '55-64' WHEN u.age > 64 AND u.age <= 120 THEN '65+' END AS age_band
             FROM le LEFT JOIN kyc_users u ON u.user_id = le.user_id),
seg_l AS (SELECT 'country' AS dimension, country AS value, approved FROM seg UNION ALL SELECT 'age_band', age_band, approved FROM seg
          UNION ALL SELECT 'acquisition_source', acquisition_source, approved FROM seg),
seg_r AS (SELECT dimension, value, count(*)::BIGINT AS users, sum(approved)::BIGINT AS completed, round_even(sum(approved) * 100.0 / count(*) * 10, 0) / 10 AS completion_pct
          FROM seg_l WHERE value IS NOT NULL GROUP BY 1, 2),
dev AS (SELECT d.*, coalesce(le.approved, 0) AS approved FROM (SELECT DISTINCT * FROM kyc_devices) d LEFT JOIN le ON le.user_id = d.user_id),
dev_l AS (SELECT 'device_type' AS dimension, device_type AS value, approved FROM dev UNION ALL SELECT 'os', os, approved FROM dev UNION ALL
          SELECT 'camera_band', CASE WHEN camera_quality_score > -1 AND camera_quality_score <= 3 THEN 'low' WHEN camera_quality_score > 3 AND camera_quality_score <= 6 THEN 'medium'
                                     WHEN camera_quality_score > 6 AND camera_quality_score <= 10 THEN 'high' END, approved FROM dev),
dev_r AS (SELECT dimension, value, count(*)::BIGINT AS rows, sum(approved)::BIGINT AS completed, round_even(sum(approved) * 100.0 / count(*) * 10, 0) / 10 AS completion_pct
          FROM dev_l WHERE value IS NOT NULL GROUP BY 1, 2),
net AS (SELECT n.*, le.approved FROM kyc_network n JOIN le ON le.user_id = n.user_id),
net_l AS (SELECT 'network_type' AS dimension, network_type AS value, approved FROM net UNION ALL
          SELECT 'latency_band', CASE WHEN latency_ms > -1 AND latency_ms <= 100 THEN 'low_latency' WHEN latency_ms > 100 AND latency_ms <= 200 THEN 'medium_latency' WHEN latency_ms > 200 AND latency_ms <= 1000 THEN 'high_latency' END, approved FROM net UNION ALL
          SELECT 'upload_band', CASE WHEN upload_speed_mbps > -1 AND upload_speed_mbps <= 5 THEN 'slow' WHEN upload_speed_mbps > 5 AND upload_speed_mbps <= 15 THEN 'moderate' WHEN upload_speed_mbps > 15 AND upload_speed_mbps <= 1000 THEN 'fast' END, approved FROM net),
net_r AS (SELECT dimension, value, count(*)::BIGINT AS rows, sum(approved)::BIGINT AS completed, round_even(sum(approved) * 100.0 / count(*) * 10, 0) / 10 AS completion_pct
          FROM net_l WHERE value IS NOT NULL GROUP BY 1, 2),
fr AS (SELECT CASE WHEN u.fraud_risk_score > -0.01 AND u.fraud_risk_score <= 0.2 THEN 'low' WHEN u.fraud_risk_score > 0.2 AND u.fraud_risk_score <= 0.5 THEN 'medium'
                   WHEN u.fraud_risk_score > 0.5 AND u.fraud_risk_score <= 0.8 THEN 'high' WHEN u.fraud_risk_score > 0.8 AND u.fraud_risk_score <= 1.0 THEN 'very_high' END AS fraud_band,
              coalesce(le.approved, 0) AS approved FROM kyc_users u LEFT JOIN le ON le.user_id = u.user_id),
fr_r AS (SELECT fraud_band, count(*)::BIGINT AS users, sum(approved)::BIGINT AS completed, round_even(sum(approved) * 100.0 / count(*) * 10, 0) / 10 AS completion_pct
         FROM fr WHERE fraud_band IS NOT NULL GROUP BY 1)
