-- with: _crm
WITH adm AS (SELECT DISTINCT nullif(trim(user_id), '') AS uid FROM usr WHERE is_admin = 1 AND nullif(trim(user_id), '') IS NOT NULL),
c(feature_category) AS (VALUES ('Pipeline Management'), ('Workflow Automation'))
SELECT c.feature_category, (SELECT count(*) FROM adm)::BIGINT AS admins,
       (SELECT count(*) FROM adm WHERE uid IN (SELECT uid FROM ce WHERE ce.category = c.feature_category AND uid IS NOT NULL))::BIGINT AS engaged_admins,
       (SELECT count(*) FROM adm WHERE uid IN (SELECT uid FROM ce WHERE ce.category = c.feature_category AND uid IS NOT NULL)) * 100.0 / nullif((SELECT count(*) FROM adm), 0) AS engaged_pct
FROM c
