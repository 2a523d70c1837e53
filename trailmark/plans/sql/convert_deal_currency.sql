-- with: _crm
SELECT nullif(trim(deal_id), '') AS deal_id, upper(nullif(trim(currency), '')) AS currency, amount, rate AS rate_to_eur, amount_eur,
       CASE WHEN rate IS NULL THEN 1 ELSE 0 END AS is_currency_unmapped
FROM dle
