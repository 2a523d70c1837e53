-- with: _crm
SELECT ca.account_id, ca.segment, coalesce(g.region, 'Unknown') AS region,
       CASE WHEN ca.account_status IN ('churned', 'cancelled') THEN 1 ELSE 0 END AS is_churned,
       ms.event_count, ms.distinct_features, coalesce(au.active_users_30d, 0)::BIGINT AS active_users_30d,
       da.total_deals, da.open_deals, da.total_pipeline_eur, seats.users_provisioned, seats.seat_utilisation_rate,
       timing.hours_to_first_core_event, timing.is_activated_7d, timing.is_activated_14d, health.engagement_score, health.health_band,
       CASE WHEN health.days_since_last_core_event IS NULL THEN 'No Activity' WHEN health.days_since_last_core_event <= 13 THEN 'Active (<14d)'
            WHEN health.days_since_last_core_event <= 30 THEN 'At Risk (14-30d)' ELSE 'Churning (30d+)' END AS activity_risk_band,
       CASE WHEN ms.has_enabled_automation = 1 THEN 5 WHEN ms.has_moved_stage = 1 THEN 4 WHEN ms.has_logged_activity = 1 THEN 3
            WHEN ms.has_created_deal = 1 THEN 2 WHEN ms.first_login_at IS NOT NULL THEN 1 ELSE 0 END::INT AS activation_stage
FROM ca LEFT JOIN geo_c g ON g.country_code = coalesce(ca.country_code, 'ZZ') LEFT JOIN ms ON ms.account_id = ca.account_id
     LEFT JOIN au ON au.account_id = ca.account_id LEFT JOIN da ON da.account_id = ca.account_id LEFT JOIN seats ON seats.account_id = ca.account_id
     LEFT JOIN timing ON timing.account_id = ca.account_id LEFT JOIN health ON health.account_id = ca.account_id
