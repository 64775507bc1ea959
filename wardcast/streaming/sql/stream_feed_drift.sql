with baseline as (select feature as source, value from daily_values where is_baseline),
observed as (select feature as source, pull_id as grp, value from feed_values)
select grp as pull_id, source as feature, n_current, psi, psi_level as drift_level
from drift_index
where n_baseline > 0 and n_current > 0
