-- with: _funnel_events _segments
SELECT * FROM fr_r
