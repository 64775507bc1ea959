with baseline as (select feature as source, value from daily_values where is_baseline),
observed as (
    select regexp_replace(f.name, '_lag_(1|7|14)$', '') as source, [model_uri, f.name] as grp,
        if(isnan(f.value), null, f.value) as value
    from (select model_uri, unnest(request_features) as f from prediction_audit)
), ranges as (select source, min(value) as low, max(value) as high from baseline group by source),
outside as (
    select grp, count(*) filter (value not between low - 1e-9 and high + 1e-9) as n_outside
    from observed join ranges using (source) group by grp
)
select grp[1] as model_uri, grp[2] as feature, n_current, n_outside, psi, psi_level as drift_level
from drift_index join outside using (grp)
where n_baseline > 0 and n_current >= 30
