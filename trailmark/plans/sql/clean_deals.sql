-- with: _crm
SELECT nullif(trim(deal_id), '') AS deal_id, acct AS account_id, nullif(trim(owner_user_id), '') AS owner_user_id, pipe AS pipeline_id,
       stage AS current_stage_id, st AS status, d.created_at, closed_at, last_stage_changed_at, amount, upper(nullif(trim(currency), '')) AS currency,
       cc AS country_code, src AS source_system, batch_id, amount_eur, CAST(d.created_at AS DATE) AS created_date, CAST(closed_at AS DATE) AS closed_date,
       (year(d.created_at) * 100 + month(d.created_at))::INT AS created_year_month, year(d.created_at)::INT AS created_year,
       year(d.created_at)::VARCHAR || '-' || quarter(d.created_at)::VARCHAR || 'Q' AS created_quarter,
       round((epoch_us(closed_at) - epoch_us(d.created_at)) / 86400000000.0)::BIGINT AS days_to_close,
       round((epoch_us(as_of) - epoch_us(last_stage_changed_at)) / 86400000000.0)::BIGINT AS days_since_stage_change,
       CASE WHEN amount IS NULL THEN 1 ELSE 0 END AS is_amount_missing,
       CASE WHEN current_stage_id IS NULL OR current_stage_id = '' THEN 1 ELSE 0 END AS is_stage_missing,
       CASE WHEN closed_at IS NOT NULL THEN 1 ELSE 0 END AS is_closed,
       CASE WHEN st = 'won' THEN 1 ELSE 0 END AS is_won, CASE WHEN st = 'lost' THEN 1 ELSE 0 END AS is_lost, CASE WHEN st = 'open' THEN 1 ELSE 0 END AS is_open,
       CASE WHEN acct IS NULL OR acct NOT IN (SELECT account_id FROM ca WHERE account_id IS NOT NULL) THEN 1 ELSE 0 END AS is_account_unmapped,
       CASE WHEN rate IS NULL THEN 1 ELSE 0 END AS is_currency_unmapped
FROM dle d CROSS JOIN params
