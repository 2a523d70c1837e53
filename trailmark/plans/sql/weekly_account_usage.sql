-- with: _crm
SELECT acct AS account_id, isoyear(eday)::VARCHAR || '-' || lpad(weekofyear(eday)::VARCHAR, 2, '0') AS iso_week, count(*)::BIGINT AS events,
       count(DISTINCT uid)::BIGINT AS active_users, count(DISTINCT CASE WHEN core = 1 THEN uid END)::BIGINT AS value_users,
       count(DISTINCT CASE WHEN core = 1 THEN uid END)::DOUBLE / nullif(count(DISTINCT uid), 0) AS value_user_ratio
FROM ce WHERE acct IS NOT NULL AND eday IS NOT NULL GROUP BY 1, 2
