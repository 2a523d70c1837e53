-- with: _crm
SELECT account_id, engagement_score, health_band, days_since_last_core_event,
       CASE WHEN days_since_last_core_event IS NULL THEN 'No Activity' WHEN days_since_last_core_event <= 13 THEN 'Active (<14d)'
            WHEN days_since_last_core_event <= 30 THEN 'At Risk (14-30d)' ELSE 'Churning (30d+)' END AS activity_risk_band
FROM health
