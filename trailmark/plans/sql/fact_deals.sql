-- with: _crm
SELECT nullif(trim(deal_id), '') AS deal_id, coalesce(acct, 'UNKNOWN') AS account_id, nullif(trim(owner_user_id), '') AS owner_user_id, pipe AS pipeline_id,
       stage AS current_stage_id, st AS status, coalesce(cc, 'ZZ') AS country_code, src AS source_system, upper(nullif(trim(currency), '')) AS currency, amount_eur,
       (year(created_at) * 10000 + month(created_at) * 100 + day(created_at))::INT AS created_date_key,
       (year(closed_at) * 10000 + month(closed_at) * 100 + day(closed_at))::INT AS closed_date_key,
       round((epoch_us(closed_at) - epoch_us(created_at)) / 86400000000.0)::BIGINT AS days_to_close,
       round((epoch_us(as_of) - epoch_us(last_stage_changed_at)) / 86400000000.0)::BIGINT AS days_since_stage_change,
       CASE WHEN st = 'won' THEN 1 ELSE 0 END AS is_won, CASE WHEN st = 'lost' THEN 1 ELSE 0 END AS is_lost, CASE WHEN st = 'open' THEN 1 ELSE 0 END AS is_open,
       CASE WHEN closed_at IS NOT NULL THEN 1 ELSE 0 END AS is_closed, CASE WHEN amount IS NULL THEN 1 ELSE 0 END AS is_amount_missing,
       CASE WHEN rate IS NULL THEN 1 ELSE 0 END AS is_currency_unmapped, 1 AS deal_count
FROM dle CROSS JOIN params
