-- with: _crm
SELECT ca.segment, count(*)::BIGINT AS accounts, count_if(coalesce(ms.distinct_features, 0) >= 3)::BIGINT AS multi_feature_accounts,
       count_if(coalesce(ms.distinct_features, 0) >= 3) * 100.0 / count(*) AS multi_feature_pct
FROM ca LEFT JOIN ms ON ms.account_id = ca.account_id GROUP BY ca.segment
