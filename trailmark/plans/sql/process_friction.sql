-- with: _funnel_events
SELECT lower(trim(kyc_step)) AS step, count(*)::BIGINT AS events, avg(duration_seconds) AS mean_duration,
       quantile_cont(duration_seconds, 0.5) AS median_duration, count_if(lower(trim(status)) = 'abandon') * 100.0 / count(*) AS abandon_pct
FROM ue WHERE lower(trim(kyc_step)) IN ('phone_verification','personal_information','address_verification') GROUP BY 1
