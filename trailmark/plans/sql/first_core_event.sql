-- with: _crm
SELECT acct AS account_id,
       min(canon) FILTER (WHERE core = 1 AND ts = first_ts) AS first_core_event_name,
       min(canon) FILTER (WHERE core = 1 AND ts = first_core_ts) AS first_core_event_name_core_only
FROM (SELECT *, min(ts) OVER (PARTITION BY acct) AS first_ts, min(ts) FILTER (WHERE core = 1) OVER (PARTITION BY acct) AS first_core_ts
      FROM ce WHERE acct IS NOT NULL AND ts IS NOT NULL) GROUP BY acct
