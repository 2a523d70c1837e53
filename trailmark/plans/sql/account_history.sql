WITH b AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS n, lead(batch_id) OVER (ORDER BY batch_id) AS next_id FROM (SELECT DISTINCT batch_id FROM accounts)),
a AS (SELECT DISTINCT trim(account_id) AS account_id, n, batch_id, next_id, lower(nullif(trim(account_status), '')) AS account_status, lower(nullif(trim(segment), '')) AS segment,
             coalesce(nullif(trim(industry), ''), 'Unknown') AS industry, upper(nullif(trim(country_code), '')) AS country_code, nullif(trim(employee_band), '') AS employee_band,
             lower(nullif(trim(replace(acquisition_channel, '-', '_')), '')) AS acquisition_channel
      FROM accounts JOIN b USING (batch_id)),
-- Within a run the batch number and the row's place among equal rows grow alike.
runs AS (SELECT *, n - row_number() OVER (PARTITION BY account_id, account_status, segment, industry, country_code, employee_band, acquisition_channel ORDER BY n) AS run FROM a)
SELECT account_id, min(batch_id) AS valid_from, 
       (SELECT next_id FROM b WHERE b.n = max(runs.n)) AS valid_to,
       CASE WHEN max(n) = (SELECT max(n) FROM b) THEN 1 ELSE 0 END AS is_current,
       account_status, segment, industry, country_code, employee_band, acquisition_channel
FROM runs GROUP BY account_id, account_status, segment, industry, country_code, employee_band, acquisition_channel, run
