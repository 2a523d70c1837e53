WITH st(stage_id, stage_order) AS (VALUES ('STG-01',1),('STG-02',2),('STG-03',3),('STG-04',4),('STG-05',5),('STG-06',6)),
h AS (SELECT trim(deal_id) AS deal_id, st.stage_order, changed_at FROM deal_stage_history JOIN st ON st.stage_id = trim(deal_stage_history.stage_id)
      WHERE trim(deal_id) IN (SELECT trim(deal_id) FROM deals WHERE batch_id = (SELECT max(batch_id) FROM deals))),
f AS (SELECT deal_id, stage_order, min(changed_at) AS first_at FROM h GROUP BY ALL),
c AS (SELECT stage_order, count(*) AS entered,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM h WHERE h.deal_id = f.deal_id AND h.stage_order = f.stage_order + 1 AND h.changed_at >= f.first_at)) AS advanced
      FROM f GROUP BY stage_order)
SELECT st.stage_id, st.stage_order, coalesce(entered, 0)::BIGINT AS entered,
       CASE WHEN st.stage_order < 6 THEN coalesce(advanced, 0) END::BIGINT AS advanced,
       CASE WHEN st.stage_order < 6 THEN advanced * 100.0 / nullif(entered, 0) END AS conversion_pct
FROM st LEFT JOIN c ON c.stage_order = st.stage_order
