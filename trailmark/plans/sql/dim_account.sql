-- with: _crm
SELECT ca.account_id, nullif(trim(a.account_name), '') AS account_name, coalesce(ca.country_code, 'ZZ') AS country_code,
       coalesce(g.country_name, 'Unknown') AS country_name, coalesce(g.region, 'Unknown') AS region, coalesce(g.market, 'Unknown') AS market,
       coalesce(g.sales_region, 'Unknown') AS sales_region, coalesce(nullif(trim(a.industry), ''), 'Unknown') AS industry, ca.segment,
       ca.acquisition_channel, ca.account_status, ca.created_at,
       (year(ca.created_at) * 10000 + month(ca.created_at) * 100 + day(ca.created_at))::INT AS created_date_key,
       ca.trial_start_date, ca.trial_end_date,
       CASE WHEN ca.account_status IN ('churned', 'cancelled') THEN 1 ELSE 0 END AS is_churned,
       CASE WHEN ca.trial_start_date <= as_of AND as_of <= ca.trial_end_date THEN 1 ELSE 0 END AS is_in_trial,
       strftime(ca.created_at, '%Y-%m') AS cohort_month, year(ca.created_at)::INT AS cohort_year, quarter(ca.created_at)::INT AS cohort_quarter
FROM acc a JOIN ca ON ca.account_id IS NOT DISTINCT FROM nullif(trim(a.account_id), '') CROSS JOIN params
     LEFT JOIN geo_c g ON g.country_code = coalesce(ca.country_code, 'ZZ')
