with baseline as (select feature as source, value from daily_values where date < date '2024-01-01'),
observed as (
    select feature as source, date_trunc('week', date)::date as grp, value
    from daily_values where date >= date '2024-01-01'
)
select source as feature, grp as week_start, n_current, psi, psi_level as drift_level,
    psi - lag(psi) over (partition by source order by grp) as psi_change
from drift_index
where n_baseline > 0 and n_current > 0
