with expected as (
    select pull_id, feature, list_contains(header, feature) as listed
    from pulls join measure_names on true
)
select pull_id, feature, listed, count(value) as n_values,
    if(count(row_id) = 0, 0, (count(row_id) - count(value)) / count(row_id)) as null_rate,
    case feature when 'staffed_adult_icu_bed_occupancy' then 0.12
        when 'inpatient_beds_used' then 0.10 when 'adult_icu_bed_utilization' then 0.10
    end::double as warning_rate
from expected left join feed_values using (pull_id, feature)
group by pull_id, feature, listed
