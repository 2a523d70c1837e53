-- shared prefix: parsed session starts and signup times
WITH sess AS (SELECT session_id, user_id, time_of_day,
                     CASE WHEN regexp_full_match(trim(session_start), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
                          THEN try_strptime(replace(trim(session_start), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS start_ts
              FROM kyc_sessions),
usr_t AS (SELECT user_id, CASE WHEN regexp_full_match(trim(signup_time), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
                               THEN try_strptime(replace(trim(signup_time), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS signup_ts
          FROM kyc_users)
