-- with: _funnel_events
WITH c(column_name, data_type, pos) AS (VALUES ('event_id', 'bigint', 1), ('user_id', 'string', 2), ('session_id', 'string', 3), ('kyc_step', 'string', 4),
        ('status', 'string', 5), ('duration_seconds', 'int', 6), ('retry_count', 'int', 7), ('error_code', 'string', 8)),
t AS (SELECT count(*) AS rc, (SELECT count(*) FROM (SELECT DISTINCT * FROM kyc_events)) AS dc FROM kyc_events)
SELECT c.column_name, c.data_type,
       CASE c.column_name WHEN 'event_id' THEN (SELECT count_if(event_id IS NULL) FROM kyc_events) WHEN 'user_id' THEN (SELECT count_if(user_id IS NULL) FROM kyc_events)
            WHEN 'session_id' THEN (SELECT count_if(session_id IS NULL) FROM kyc_events) WHEN 'kyc_step' THEN (SELECT count_if(kyc_step IS NULL) FROM kyc_events)
            WHEN 'status' THEN (SELECT count_if(status IS NULL) FROM kyc_events) WHEN 'duration_seconds' THEN (SELECT count_if(duration_seconds IS NULL) FROM kyc_events)
            WHEN 'retry_count' THEN (SELECT count_if(retry_count IS NULL) FROM kyc_events) ELSE (SELECT count_if(error_code IS NULL) FROM kyc_events) END::BIGINT AS null_count,
       CASE c.column_name WHEN 'user_id' THEN (SELECT count(DISTINCT user_id) FROM kyc_events) WHEN 'session_id' THEN (SELECT count(DISTINCT session_id) FROM kyc_events)
            WHEN 'kyc_step' THEN (SELECT count(DISTINCT kyc_step) FROM kyc_events) WHEN 'status' THEN (SELECT count(DISTINCT status) FROM kyc_events)
            WHEN 'error_code' THEN (SELECT count(DISTINCT error_code) FROM kyc_events) END::BIGINT AS distinct_count,
       t.rc::BIGINT AS row_count, 8 AS column_count, t.rc > t.dc AS has_repeated_rows, (t.rc - t.dc)::BIGINT AS repeated_rows
FROM c, t
