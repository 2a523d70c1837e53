-- with: _funnel_events _segments
SELECT * FROM dev_r
