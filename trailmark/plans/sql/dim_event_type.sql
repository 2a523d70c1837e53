-- with: _crm
SELECT event_name, feature_category, is_core_event, CASE WHEN event_name = 'login' THEN 1 ELSE 0 END AS is_auth_event,
       array_to_string(list_transform(string_split(event_name, '_'), lambda x: upper(x[1]) || lower(x[2:])), ' ') AS event_label,
       row_number() OVER (ORDER BY CASE WHEN event_name = 'unmapped' THEN 1 ELSE 0 END, is_core_event DESC, event_name)::INT AS sort_order
FROM (SELECT DISTINCT a.canonical_name AS event_name, s.feature_category, s.is_core_event FROM event_aliases a
      LEFT JOIN event_aliases s ON s.raw_event_name = a.canonical_name
      UNION ALL SELECT 'unmapped', 'Unmapped', 0)
