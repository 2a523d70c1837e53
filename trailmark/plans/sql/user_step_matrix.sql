-- with: _funnel_events
SELECT user_id,
       max(CASE WHEN step = 'start_kyc' THEN reached ELSE 0 END)::INT AS reached_start_kyc, max(CASE WHEN step = 'start_kyc' THEN succeeded ELSE 0 END)::INT AS succeeded_start_kyc,
       max(CASE WHEN step = 'phone_verification' THEN reached ELSE 0 END)::INT AS reached_phone_verification, max(CASE WHEN step = 'phone_verification' THEN succeeded ELSE 0 END)::INT AS succeeded_phone_verification,
       max(CASE WHEN step = 'personal_information' THEN reached ELSE 0 END)::INT AS reached_personal_information, max(CASE WHEN step = 'personal_information' THEN succeeded ELSE 0 END)::INT AS succeeded_personal_information,
       max(CASE WHEN step = 'document_upload' THEN reached ELSE 0 END)::INT AS reached_document_upload, max(CASE WHEN step = 'document_upload' THEN succeeded ELSE 0 END)::INT AS succeeded_document_upload,
       max(CASE WHEN step = 'document_validation' THEN reached ELSE 0 END)::INT AS reached_document_validation, max(CASE WHEN step = 'document_validation' THEN succeeded ELSE 0 END)::INT AS succeeded_document_validation,
       max(CASE WHEN step = 'selfie_capture' THEN reached ELSE 0 END)::INT AS reached_selfie_capture, max(CASE WHEN step = 'selfie_capture' THEN succeeded ELSE 0 END)::INT AS succeeded_selfie_capture,
       max(CASE WHEN step = 'face_match' THEN reached ELSE 0 END)::INT AS reached_face_match, max(CASE WHEN step = 'face_match' THEN succeeded ELSE 0 END)::INT AS succeeded_face_match,
       max(CASE WHEN step = 'address_verification' THEN reached ELSE 0 END)::INT AS reached_address_verification, max(CASE WHEN step = 'address_verification' THEN succeeded ELSE 0 END)::INT AS succeeded_address_verification,
       max(CASE WHEN step = 'manual_review' THEN reached ELSE 0 END)::INT AS reached_manual_review, max(CASE WHEN step = 'manual_review' THEN succeeded ELSE 0 END)::INT AS succeeded_manual_review,
       max(CASE WHEN step = 'kyc_approved' THEN reached ELSE 0 END)::INT AS reached_kyc_approved, max(CASE WHEN step = 'kyc_approved' THEN succeeded ELSE 0 END)::INT AS succeeded_kyc_approved
FROM flags GROUP BY user_id
