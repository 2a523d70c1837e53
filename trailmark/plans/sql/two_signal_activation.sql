-- with: _crm
SELECT a.account_id, a.created_date, e.first_core_event_date, d.first_deal_date,
       CASE WHEN e.first_core_event_date IS NOT NULL AND d.first_deal_date IS NOT NULL THEN greatest(e.first_core_event_date, d.first_deal_date) END AS activation_date,
       (e.first_core_event_date IS NOT NULL AND d.first_deal_date IS NOT NULL) AS is_activated,
       CASE WHEN e.first_core_event_date IS NOT NULL AND d.first_deal_date IS NOT NULL THEN date_diff('day', a.created_date, greatest(e.first_core_event_date, d.first_deal_date)) END::INT AS time_to_value_days,
       coalesce(e.n, 0)::BIGINT AS core_events_14d, coalesce(d.n, 0)::BIGINT AS deals_14d
FROM (SELECT account_id, CAST(created_at AS DATE) AS created_date FROM ca) a
LEFT JOIN (SELECT a2.account_id, min(ce.eday) AS first_core_event_date, count(*) AS n FROM ce JOIN (SELECT account_id, CAST(created_at AS DATE) AS cd FROM ca) a2
             ON ce.acct = a2.account_id AND ce.eday BETWEEN a2.cd AND a2.cd + 14 WHERE ce.did IS NOT NULL GROUP BY a2.account_id) e ON e.account_id = a.account_id
LEFT JOIN (SELECT a2.account_id, min(CAST(d.created_at AS DATE)) AS first_deal_date, count(*) AS n FROM dle d JOIN (SELECT account_id, CAST(created_at AS DATE) AS cd FROM ca) a2
             ON d.acct = a2.account_id AND CAST(d.created_at AS DATE) BETWEEN a2.cd AND a2.cd + 14 GROUP BY a2.account_id) d ON d.account_id = a.account_id
