-- with: _funnel_events _segments
SELECT * FROM seg_r
