-- with: _crm
SELECT uid AS user_id, eday AS event_date, count_if(core = 1)::BIGINT AS core_events, count_if(core <> 1)::BIGINT AS surface_events, count(*)::BIGINT AS total_events
FROM ce WHERE uid IS NOT NULL AND eday IS NOT NULL GROUP BY 1, 2
