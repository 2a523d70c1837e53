-- with: _funnel_events
SELECT error_code, count(*)::BIGINT AS events, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM ue WHERE lower(trim(kyc_step)) IN ('document_upload','document_validation') AND lower(trim(status)) = 'fail' AND error_code IS NOT NULL
GROUP BY error_code
