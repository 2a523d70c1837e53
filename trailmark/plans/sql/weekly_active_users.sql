-- with: _crm
SELECT acct AS account_id, isoyear(eday)::VARCHAR || '-' || lpad(weekofyear(eday)::VARCHAR, 2, '0') AS iso_week, count(DISTINCT uid)::BIGINT AS weekly_active_users
FROM ce WHERE acct IS NOT NULL AND uid IS NOT NULL AND eday IS NOT NULL AND NOT coalesce(lower(trim(raw_name)) IN ('login', 'user_login'), false)
GROUP BY 1, 2
