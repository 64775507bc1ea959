with by_state as (
    select state, feature, coalesce(median(value), 0) as own
    from daily_values where is_baseline group by all
), overall as (
    select feature, median(value) as fallback from daily_values where is_baseline group by all
), cells as (
    select row_id, state, date, feature, coalesce(value, own, fallback, 0) as filled,
        count(*) filter (value is null) over (partition by row_id)::int as n_filled
    from daily_values left join by_state using (state, feature) left join overall using (feature)
)
select * exclude (n_filled), n_filled
from cells
pivot (first(filled) for feature in (
    'inpatient_beds', 'inpatient_beds_used', 'inpatient_beds_used_covid',
    'inpatient_beds_utilization', 'total_staffed_adult_icu_beds', 'adult_icu_bed_utilization',
    'previous_day_admission_adult_covid_confirmed', 'previous_day_admission_adult_covid_suspected',
    'previous_day_admission_influenza_confirmed', 'total_patients_hospitalized_confirmed_influenza',
    'critical_staffing_shortage_today_yes', 'critical_staffing_shortage_today_no',
    'critical_staffing_shortage_anticipated_within_week_yes',
    'critical_staffing_shortage_anticipated_within_week_no', 'staffed_adult_icu_bed_occupancy'
))
