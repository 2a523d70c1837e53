-- with: _crm
WITH dacc AS (SELECT ca.account_id, coalesce(g.region, 'Unknown') AS region, ca.segment FROM ca LEFT JOIN geo_c g ON g.country_code = coalesce(ca.country_code, 'ZZ')),
det AS (SELECT DISTINCT a.canonical_name AS event_name, s.feature_category FROM event_aliases a LEFT JOIN event_aliases s ON s.raw_event_name = a.canonical_name
        UNION ALL SELECT 'unmapped', 'Unmapped')
SELECT (year(eday) * 100 + month(eday))::INT AS event_year_month, dacc.region, dacc.segment, det.feature_category,
       count(*)::BIGINT AS events, count(DISTINCT ce.acct)::BIGINT AS active_accounts, count(DISTINCT ce.uid)::BIGINT AS active_users
FROM ce LEFT JOIN dacc ON dacc.account_id = ce.acct LEFT JOIN det ON det.event_name = coalesce(ce.canon, 'unmapped')
GROUP BY 1, 2, 3, 4
