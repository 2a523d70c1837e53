-- with: _crm
SELECT s.stage_id, s.stage_order, count(ended)::BIGINT AS ended_stays, median(ended) AS median_days, count(waiting)::BIGINT AS waiting_deals, median(waiting) AS median_waiting_days
FROM (VALUES ('STG-01', 1), ('STG-02', 2), ('STG-03', 3), ('STG-04', 4), ('STG-05', 5), ('STG-06', 6)) s(stage_id, stage_order)
LEFT JOIN (
  SELECT stage_id, CASE WHEN next_at IS NOT NULL THEN epoch_us(next_at) - epoch_us(changed_at)
                        WHEN st IN ('won', 'lost') AND closed_at >= changed_at THEN epoch_us(closed_at) - epoch_us(changed_at) END / 86400000000.0 AS ended,
         CASE WHEN next_at IS NULL AND st = 'open' AND changed_at < as_of THEN epoch_us(as_of) - epoch_us(changed_at) END / 86400000000.0 AS waiting
  FROM (SELECT *, lead(changed_at) OVER (PARTITION BY deal_id ORDER BY changed_at, stage_id) AS next_at
        FROM (SELECT trim(deal_id) AS deal_id, trim(stage_id) AS stage_id, changed_at,
                     lag(trim(stage_id)) OVER (PARTITION BY trim(deal_id) ORDER BY changed_at, trim(stage_id)) AS earlier
              FROM deal_stage_history WHERE trim(stage_id) BETWEEN 'STG-01' AND 'STG-06')
        WHERE earlier IS DISTINCT FROM stage_id) h
  JOIN (SELECT trim(deal_id) AS deal_id, st, closed_at FROM dle) d USING (deal_id), params) x ON x.stage_id = s.stage_id
GROUP BY 1, 2
