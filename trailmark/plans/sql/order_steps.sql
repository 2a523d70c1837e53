-- with: _funnel_events
SELECT event_id, user_id, lower(trim(kyc_step)) AS kyc_step_clean, s.step_order, lower(trim(status)) AS status_clean
FROM kyc_events e LEFT JOIN steps s ON s.step = lower(trim(e.kyc_step))
