-- with: _crm
SELECT p.pipe AS pipeline_id, s.stage_id, past_deals, past_won, past_won / nullif(past_deals, 0) AS win_share, open_deals, open_value_eur,
       open_value_eur::DOUBLE * (past_won / nullif(past_deals, 0)) AS expected_value_eur
FROM (SELECT DISTINCT pipe FROM dle) p CROSS JOIN (VALUES ('STG-01'), ('STG-02'), ('STG-03'), ('STG-04'), ('STG-05'), ('STG-06')) s(stage_id),
LATERAL (SELECT count(*)::BIGINT AS past_deals, (count(*) FILTER (WHERE st = 'won'))::BIGINT AS past_won FROM dle
         WHERE dle.pipe IS NOT DISTINCT FROM p.pipe AND st IN ('won', 'lost')
           AND (trim(deal_id), s.stage_id) IN (SELECT (trim(deal_id), trim(stage_id)) FROM deal_stage_history)) past,
LATERAL (SELECT count(*)::BIGINT AS open_deals, sum(amount_eur)::DECIMAL(28,2) AS open_value_eur FROM dle
         WHERE dle.pipe IS NOT DISTINCT FROM p.pipe AND st = 'open' AND dle.stage = s.stage_id) waiting
