-- with: _funnel_events _segments
SELECT row_number() OVER (ORDER BY completion_pct, dimension, value)::INT AS rank, dimension, value, completion_pct FROM (
  SELECT dimension, value, completion_pct FROM seg_r UNION ALL SELECT dimension, value, completion_pct FROM dev_r WHERE dimension <> 'os'
  UNION ALL SELECT dimension, value, completion_pct FROM net_r UNION ALL SELECT 'fraud_band', fraud_band, completion_pct FROM fr_r)
ORDER BY rank LIMIT 5
