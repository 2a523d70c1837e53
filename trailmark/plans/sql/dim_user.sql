-- with: _crm
SELECT nullif(trim(u.user_id), '') AS user_id, nullif(trim(u.account_id), '') AS account_id, nullif(trim(full_name), '') AS full_name,
       lower(nullif(trim(email), '')) AS email, coalesce(lower(nullif(trim(job_role), '')), 'unknown') AS job_role,
       lower(nullif(trim(user_status), '')) AS user_status, is_admin,
       CASE WHEN last_seen_at IS NULL THEN 'Never' WHEN d <= 7 THEN 'Active (0-7d)' WHEN d <= 14 THEN 'Recent (8-14d)' WHEN d <= 30 THEN 'Fading (15-30d)' ELSE 'Dormant (30d+)' END AS recency_band,
       ca.segment, ca.acquisition_channel, CASE WHEN ca.account_id IS NULL THEN NULL ELSE coalesce(ca.country_code, 'ZZ') END AS country_code,
       CASE WHEN ca.account_id IS NULL THEN NULL ELSE coalesce(g.region, 'Unknown') END AS region
FROM (SELECT *, (epoch_us(as_of) - epoch_us(last_seen_at)) / 86400000000.0 AS d FROM usr, params) u
     LEFT JOIN ca ON ca.account_id = nullif(trim(u.account_id), '') LEFT JOIN geo_c g ON g.country_code = coalesce(ca.country_code, 'ZZ')
