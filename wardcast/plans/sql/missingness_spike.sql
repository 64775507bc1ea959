with shares as (
    select feature,
        coalesce(avg((value is null)::int) filter (is_baseline), 0) as was,
        coalesce(avg((value is null)::int) filter (not is_baseline), 0) as now,
        case when was > 0 and now > 1.5 * was then 'alert'
            when now > was + 0.1 then 'warning' else 'ok' end as status
    from measure_names left join daily_values using (feature)
    group by feature
)
select feature, was as baseline_missingness, now as current_missingness,
    now / nullif(was, 0) as ratio, status, bool_and(status <> 'alert') over () as passed
from shares
