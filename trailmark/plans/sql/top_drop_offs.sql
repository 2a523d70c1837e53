-- with: _funnel_events
WITH r AS (SELECT step, step_order, coalesce(users_reached - lag(users_succeeded) OVER (ORDER BY step_order), 0)::BIGINT AS drop_off FROM fs),
d AS (SELECT fs.step, fs.step_order, coalesce(x.n, 0)::BIGINT AS drop_users FROM fs LEFT JOIN (SELECT last_step, count(*) AS n FROM le WHERE approved = 0 GROUP BY 1) x ON x.last_step = fs.step WHERE fs.step <> 'kyc_approved')
SELECT 'funnel_drop_off' AS list_name, row_number() OVER (ORDER BY drop_off DESC, step_order)::INT AS rank, step, drop_off AS value FROM r WHERE step_order BETWEEN 2 AND 9 QUALIFY rank <= 3
UNION ALL
SELECT 'last_step_stops', row_number() OVER (ORDER BY drop_users DESC, step_order)::INT AS rank, step, drop_users FROM d QUALIFY rank <= 5
