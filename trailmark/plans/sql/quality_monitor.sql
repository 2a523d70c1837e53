-- with: _crm
SELECT batch_id, count(*)::BIGINT AS rows, count_if(is_test_event = 1)::BIGINT AS test_events, count_if(c)::BIGINT AS clean_rows,
       count_if(c AND user_id IS NULL) * 100.0 / nullif(count_if(c), 0) AS null_user_pct,
       count_if(c AND account_id IS NULL) * 100.0 / nullif(count_if(c), 0) AS null_account_pct,
       count_if(c AND nullif(trim(event_id), '') IS NULL) * 100.0 / nullif(count_if(c), 0) AS null_event_id_pct,
       count_if(c AND a.raw_event_name IS NULL)::BIGINT AS unmapped_events,
       count(DISTINCT CASE WHEN c AND a.raw_event_name IS NULL THEN lower(nullif(trim(e.event_name), '')) END)::BIGINT AS distinct_unmapped_names,
       count_if(c AND epoch_us(ingested_at) - epoch_us(event_timestamp) > 86400000000)::BIGINT AS late_rows
FROM (SELECT *, coalesce(is_test_event, 0) = 0 AS c FROM product_events) e LEFT JOIN event_aliases a ON a.raw_event_name = nullif(trim(e.event_name), '')
GROUP BY batch_id
