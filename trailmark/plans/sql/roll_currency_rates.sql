-- with: _crm
WITH u(currency_code, rate_to_eur, effective_from) AS (VALUES ('GBP', 1.171000::DECIMAL(12,6), DATE '2026-07-01'), ('USD', 0.921000::DECIMAL(12,6), DATE '2026-07-01')),
h AS (SELECT DISTINCT * FROM currency_rates),
m AS (SELECT * FROM h UNION ALL SELECT currency_code, rate_to_eur, effective_from, NULL::DATE, NULL::VARCHAR FROM u
      WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.currency_code = u.currency_code AND h.effective_from = u.effective_from))
SELECT currency_code, rate_to_eur, effective_from,
       coalesce(effective_to, (SELECT min(u.effective_from) FROM u WHERE u.currency_code = m.currency_code AND u.effective_from > m.effective_from)) AS effective_to, notes
FROM m
