-- shared prefix: de-duplicated funnel events at the ten known steps
WITH steps(step, step_order) AS (VALUES ('start_kyc',1),('phone_verification',2),('personal_information',3),('document_upload',4),('document_validation',5),('selfie_capture',6),('face_match',7),('address_verification',8),('manual_review',9),('kyc_approved',10)),
ue AS (SELECT DISTINCT * FROM kyc_events),
fe AS (SELECT ue.event_id, ue.user_id, ue.session_id, lower(trim(ue.kyc_step)) AS step, lower(trim(ue.status)) AS status,
              ue.duration_seconds, ue.retry_count, ue.error_code, s.step_order
       FROM ue JOIN steps s ON s.step = lower(trim(ue.kyc_step))),
flags AS (SELECT user_id, step, step_order, 1 AS reached,
                 max(CASE WHEN status='success' THEN 1 ELSE 0 END) AS succeeded,
                 max(CASE WHEN status='fail' THEN 1 ELSE 0 END) AS failed,
                 max(CASE WHEN status='abandon' THEN 1 ELSE 0 END) AS abandoned
          FROM fe GROUP BY user_id, step, step_order),
fs AS (SELECT s.step, s.step_order, coalesce(sum(f.reached),0)::BIGINT AS users_reached, coalesce(sum(f.succeeded),0)::BIGINT AS users_succeeded,
              coalesce(sum(f.failed),0)::BIGINT AS users_failed, coalesce(sum(f.abandoned),0)::BIGINT AS users_abandoned
       FROM steps s LEFT JOIN flags f ON f.step = s.step GROUP BY s.step, s.step_order),
le AS (SELECT user_id, event_id AS last_event_id, step AS last_step, status AS last_status, session_id AS last_session_id,
              CASE WHEN step = 'kyc_approved' THEN 1 ELSE 0 END AS approved
       FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_id DESC) AS rn FROM fe) WHERE rn = 1),
total AS (SELECT count(DISTINCT user_id) AS n FROM kyc_users)
