-- with: _funnel_events
SELECT a.step AS from_step, b.step AS to_step,
       (SELECT count(*) FROM flags f WHERE f.step = a.step AND f.succeeded = 1)::BIGINT AS succeeded_from,
       (SELECT count(*) FROM flags f WHERE f.step = b.step)::BIGINT AS reached_to,
       (SELECT count(*) FROM flags f WHERE f.step = b.step AND f.user_id NOT IN (SELECT user_id FROM flags g WHERE g.step = a.step AND g.succeeded = 1))::BIGINT AS bypassers
FROM steps a JOIN steps b ON b.step_order = a.step_order + 1
