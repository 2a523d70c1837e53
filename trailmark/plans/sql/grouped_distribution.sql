-- with: _funnel_events
WITH j AS (SELECT n.network_type, n.latency_ms, n.packet_loss, n.upload_speed_mbps FROM ue JOIN kyc_network n ON n.user_id = ue.user_id WHERE n.network_type IS NOT NULL),
l AS (SELECT network_type, 'latency_ms' AS measure, latency_ms AS v FROM j UNION ALL SELECT network_type, 'packet_loss', packet_loss FROM j
      UNION ALL SELECT network_type, 'upload_speed_mbps', upload_speed_mbps FROM j)
SELECT network_type, measure, count(v)::BIGINT AS n, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q75, max(v) AS max, avg(v) AS mean
FROM l WHERE v IS NOT NULL GROUP BY 1, 2
