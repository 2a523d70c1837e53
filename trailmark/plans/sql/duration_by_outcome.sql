-- with: _funnel_events _kyc_times
WITH sd AS (SELECT s.session_id, max(ue.duration_seconds) / 60.0 AS mins FROM kyc_sessions s JOIN ue ON ue.session_id = s.session_id GROUP BY 1),
j AS (SELECT CASE WHEN le.approved = 1 THEN 'completed' ELSE 'dropped' END AS outcome, sd.mins FROM le JOIN sd ON sd.session_id = le.last_session_id WHERE sd.mins IS NOT NULL),
o(outcome) AS (VALUES ('completed'), ('dropped'))
SELECT o.outcome, (SELECT count(*) FROM j WHERE j.outcome = o.outcome)::BIGINT AS users, (SELECT avg(mins) FROM j WHERE j.outcome = o.outcome) AS mean_minutes,
       (SELECT quantile_cont(mins, 0.5) FROM j WHERE j.outcome = o.outcome) AS median_minutes
FROM o
