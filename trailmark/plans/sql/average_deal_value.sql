-- with: _crm
SELECT pipe AS pipeline_id, count(*)::BIGINT AS valued_won_deals, sum(amount_eur)::DECIMAL(28,2) AS won_value_eur, sum(amount_eur)::DOUBLE / count(*) AS avg_deal_value_eur
FROM dle WHERE st = 'won' AND amount_eur IS NOT NULL GROUP BY pipe
