-- with: _crm
SELECT strftime(closed_at, '%Y-%m') AS year_month, ccy AS currency, count(*)::BIGINT AS won_deals, count(at_close + amount_eur)::BIGINT AS valued_deals,
       (sum(at_close) FILTER (WHERE amount_eur IS NOT NULL))::DECIMAL(28,2) AS value_at_close_eur,
       (sum(amount_eur) FILTER (WHERE at_close IS NOT NULL))::DECIMAL(28,2) AS value_today_eur, sum(amount_eur - at_close)::DECIMAL(28,2) AS currency_effect_eur
FROM (SELECT closed_at, amount_eur, upper(nullif(trim(currency), '')) AS ccy,
             round(amount * (SELECT r.rate_to_eur FROM currency_rates r
                             WHERE r.currency_code = upper(trim(dle.currency)) AND r.effective_from <= dle.closed_at::DATE
                               AND (r.effective_to IS NULL OR r.effective_to > dle.closed_at::DATE)
                             ORDER BY r.effective_from DESC, r.rate_to_eur DESC LIMIT 1), 2)::DECIMAL(18,2) AS at_close
      FROM dle WHERE st = 'won' AND closed_at IS NOT NULL)
GROUP BY 1, 2
