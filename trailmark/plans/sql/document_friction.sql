-- with: _funnel_events
SELECT lower(trim(kyc_step)) AS step, count(*)::BIGINT AS events, avg(retry_count) AS mean_retries, max(retry_count)::INT AS max_retries,
       avg(duration_seconds) AS mean_duration, quantile_cont(duration_seconds, 0.5) AS median_duration
FROM ue WHERE lower(trim(kyc_step)) IN ('document_upload','document_validation') GROUP BY 1
