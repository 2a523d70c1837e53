-- with: _funnel_events
SELECT * FROM kyc_network WHERE user_id IN (SELECT user_id FROM kyc_users) AND user_id IN (SELECT user_id FROM kyc_events)
