-- with: _funnel_events _kyc_times
WITH bs AS (SELECT user_id, step AS session_last_step FROM (
              SELECT fe.user_id, fe.step,
                     row_number() OVER (PARTITION BY fe.user_id ORDER BY s.start_ts DESC NULLS LAST, fe.event_id DESC) AS rn
              FROM fe LEFT JOIN (SELECT session_id, any_value(start_ts) AS start_ts FROM sess GROUP BY 1) s ON s.session_id = fe.session_id)
            WHERE rn = 1)
SELECT bs.session_last_step AS step, st.step_order, count(*)::BIGINT AS users, round_even(count(*) * 100.0 / max(total.n) * 10, 0) / 10 AS pct_of_all_users
FROM bs JOIN steps st ON st.step = bs.session_last_step, total WHERE bs.session_last_step <> 'kyc_approved' GROUP BY bs.session_last_step, st.step_order
