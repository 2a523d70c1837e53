-- with: _crm
SELECT nullif(trim(a.account_id), '') AS account_id, nullif(trim(account_name), '') AS account_name, upper(nullif(trim(a.country_code), '')) AS country_code,
       nullif(trim(city), '') AS city, coalesce(nullif(trim(industry), ''), 'Unknown') AS industry, nullif(trim(employee_band), '') AS employee_band,
       lower(nullif(trim(segment), '')) AS segment, created_at, trial_start_date, trial_end_date, lower(nullif(trim(account_status), '')) AS account_status,
       lower(nullif(trim(replace(acquisition_channel, '-', '_')), '')) AS acquisition_channel, a.batch_id, a.loaded_at,
       CASE WHEN trial_start_date IS NULL THEN 1 ELSE 0 END AS is_trial_date_missing,
       CASE WHEN trial_end_date IS NULL THEN 1 ELSE 0 END AS is_trial_end_missing,
       CASE WHEN industry IS NULL OR industry = '' THEN 1 ELSE 0 END AS is_industry_imputed,
       CASE WHEN g.country_code IS NULL THEN 1 ELSE 0 END AS is_country_unmapped,
       round((epoch_us(as_of) - epoch_us(created_at)) / 86400000000.0)::BIGINT AS account_age_days,
       round((epoch_us(trial_end_date) - epoch_us(trial_start_date)) / 86400000000.0)::BIGINT AS trial_duration_days
FROM acc a CROSS JOIN params LEFT JOIN geo_c g ON g.country_code = upper(nullif(trim(a.country_code), ''))
