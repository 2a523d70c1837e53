-- with: _crm
SELECT coalesce(g.region, 'Unknown') AS region, count(*)::BIGINT AS accounts, count_if(ca.account_status = 'active')::BIGINT AS active_accounts,
       coalesce(sum(u.n), 0)::BIGINT AS users, coalesce(sum(u.n) FILTER (WHERE ca.account_status = 'active'), 0)::BIGINT AS users_in_active_accounts
FROM ca LEFT JOIN geo_c g ON g.country_code = coalesce(ca.country_code, 'ZZ')
     LEFT JOIN (SELECT nullif(trim(account_id), '') AS a, count(*) AS n FROM usr WHERE nullif(trim(account_id), '') IS NOT NULL GROUP BY 1) u ON u.a = ca.account_id
GROUP BY 1
