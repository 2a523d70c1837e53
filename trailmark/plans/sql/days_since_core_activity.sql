-- with: _crm
SELECT ca.account_id, m.d AS last_core_event_date, date_diff('day', m.d, CAST(as_of AS DATE))::INT AS days_since_core,
       CASE WHEN m.d IS NULL THEN NULL WHEN date_diff('day', m.d, CAST(as_of AS DATE)) < 14 THEN 'green'
            WHEN date_diff('day', m.d, CAST(as_of AS DATE)) <= 30 THEN 'amber' ELSE 'red' END AS core_activity_status
FROM ca CROSS JOIN params LEFT JOIN (SELECT acct, max(eday) AS d FROM ce WHERE core = 1 AND acct IS NOT NULL GROUP BY acct) m ON m.acct = ca.account_id
