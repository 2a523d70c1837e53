-- with: _funnel_events
WITH n AS (SELECT lower(trim(kyc_step)) AS step, lower(trim(status)) AS status FROM ue)
SELECT count_if(step IN ('document_upload','document_validation') AND status = 'fail') * 100.0 / nullif(count_if(step IN ('document_upload','document_validation')), 0) AS document_fail_pct,
       count_if(step IN ('document_upload','document_validation','selfie_capture','face_match') AND status = 'fail') * 100.0 / nullif(count_if(step IN ('document_upload','document_validation','selfie_capture','face_match')), 0) AS technical_fail_pct,
       count_if(step IN ('phone_verification','personal_information','address_verification') AND status = 'abandon') * 100.0 / nullif(count_if(step IN ('phone_verification','personal_information','address_verification')), 0) AS process_abandon_pct
FROM n
