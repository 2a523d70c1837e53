-- with: _crm
SELECT ca.account_id, s AS activation_stage,
       CASE s WHEN 5 THEN '5 — Full Adoption' WHEN 4 THEN '4 — Pipeline Active' WHEN 3 THEN '3 — Activity Logged' WHEN 2 THEN '2 — Deal Created'
              WHEN 1 THEN '1 — Logged In' ELSE '0 — No Activity' END AS stage_label
FROM (SELECT ca.account_id, CASE WHEN has_enabled_automation = 1 THEN 5 WHEN has_moved_stage = 1 THEN 4 WHEN has_logged_activity = 1 THEN 3
                                 WHEN has_created_deal = 1 THEN 2 WHEN first_login_at IS NOT NULL THEN 1 ELSE 0 END::INT AS s
      FROM ca LEFT JOIN ms ON ms.account_id = ca.account_id) ca
