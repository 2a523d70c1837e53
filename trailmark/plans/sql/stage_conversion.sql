-- with: _crm
WITH st(stage_id, stage_order) AS (VALUES ('STG-01',1),('STG-02',2),('STG-03',3),('STG-04',4),('STG-05',5),('STG-06',6)),
c AS (SELECT st.stage_id, st.stage_order, (SELECT count(*) FROM dle WHERE dle.stage = st.stage_id)::BIGINT AS deals_at_stage FROM st),
r AS (SELECT *, (SELECT sum(c2.deals_at_stage) FROM c c2 WHERE c2.stage_order >= c.stage_order)::BIGINT AS reached FROM c)
SELECT stage_id, stage_order, deals_at_stage, reached, lead(reached) OVER (ORDER BY stage_order) AS advanced,
       lead(reached) OVER (ORDER BY stage_order) * 100.0 / nullif(reached, 0) AS conversion_pct FROM r
