-- with: _crm
SELECT acquisition_channel, count_if(e)::BIGINT AS ended_trials, count_if(e AND account_status = 'active')::BIGINT AS converted,
       count_if(e AND account_status = 'active') * 100.0 / nullif(count_if(e), 0) AS conversion_pct
FROM (SELECT *, coalesce(trial_start_date IS NOT NULL AND trial_end_date IS NOT NULL AND trial_end_date < as_of, false) AS e FROM ca, params) GROUP BY acquisition_channel
