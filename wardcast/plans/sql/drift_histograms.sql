with baseline as (select feature as source, value from daily_values where is_baseline),
observed as (
    select feature as source, 0 as grp, if(not is_baseline, value, null) as value from daily_values
)
select source as feature, bin_no::int as bin_no, low, high, baseline_count, current_count,
    baseline_share, current_share, psi_term, sum(psi_term) over (partition by source) as psi
from drift_bins
