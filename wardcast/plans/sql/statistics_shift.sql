with figures as (
    select feature, unnest(['mean', 'std', 'median']) as statistic,
        unnest([avg(value) filter (is_baseline), stddev_samp(value) filter (is_baseline),
            median(value) filter (is_baseline)]) as was,
        unnest([avg(value) filter (not is_baseline), stddev_samp(value) filter (not is_baseline),
            median(value) filter (not is_baseline)]) as now
    from measure_names left join daily_values using (feature)
    group by feature
)
select feature, statistic, was as baseline_value, now as current_value,
    case when was <> 0 then (now - was) / abs(was) when now = was then 0
        when now <> was then 'inf'::double end as relative_change
from figures
