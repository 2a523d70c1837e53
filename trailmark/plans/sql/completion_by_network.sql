-- with: _funnel_events _segments
SELECT * FROM net_r
