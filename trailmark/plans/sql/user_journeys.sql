-- with: _funnel_events
WITH b AS (SELECT f.user_id FROM flags f WHERE f.step = 'phone_verification'
           AND f.user_id NOT IN (SELECT user_id FROM flags WHERE step = 'start_kyc' AND succeeded = 1) ORDER BY f.user_id LIMIT 5)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY session_id NULLS LAST, event_id)::INT AS seq, session_id, event_id, kyc_step, status
FROM ue WHERE user_id IN (SELECT user_id FROM b)
