-- with: _crm
SELECT lower(nullif(trim(platform), '')) AS platform, count(*)::BIGINT AS events, count(DISTINCT uid)::BIGINT AS users,
       count(*) * 100.0 / (SELECT count(*) FROM ev) AS event_share_pct
FROM ce GROUP BY 1
