with known as (select * from daily_values where state is not null),
baseline as (select [state, feature] as source, value from known where is_baseline),
observed as (select [state, feature] as source, 0 as grp, value from known where not is_baseline)
select source[1] as state, source[2] as feature, n_baseline, n_current, psi, ks_statistic,
    if(z > 1.3581, 'significant', psi_level) as drift_level
from drift_index join drift_distance using (source, n_baseline, n_current)
