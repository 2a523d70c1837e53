-- with: _funnel_events _kyc_times
SELECT tod AS derived_time_of_day, count(*)::BIGINT AS events, count_if(status = 'success')::BIGINT AS success_events, count_if(status = 'success') * 100.0 / count(*) AS success_pct
FROM (SELECT fe.status, CASE WHEN hour(s.start_ts) >= 5 AND hour(s.start_ts) < 12 THEN 'morning' WHEN hour(s.start_ts) >= 12 AND hour(s.start_ts) < 17 THEN 'afternoon'
                             WHEN hour(s.start_ts) >= 17 AND hour(s.start_ts) < 21 THEN 'evening' ELSE 'night' END AS tod
      FROM fe JOIN sess s ON s.session_id = fe.session_id AND s.user_id = fe.user_id WHERE s.start_ts IS NOT NULL)
GROUP BY 1
