with figures as (
    select count(*) - count(date) as null_dates,
        coalesce(avg((state is null)::int), 0) as no_state,
        coalesce(avg((date is null)::int), 0) as no_date,
        coalesce(avg((staffed_adult_icu_bed_occupancy is null)::int), 0) as no_occupancy,
        coalesce(avg((adult_icu_bed_utilization is null)::int), 0) as no_utilization,
        coalesce(avg((previous_day_admission_influenza_confirmed is null)::int), 0) as no_influenza,
        count(*) - count(distinct (state, date)) as surplus,
        count(*) filter (adult_icu_bed_utilization > 1.5) as too_high,
        count(*) filter (staffed_adult_icu_bed_occupancy > 1.1 * total_staffed_adult_icu_beds)
            as too_full
    from daily_rows
)
select severity, check_name, observed::double as observed, threshold::double as threshold,
    observed > threshold as triggered,
    not bool_or(severity = 'error' and observed > threshold) over () as passed
from figures, lateral (values
    ('error', 'required_columns', 0, 0),
    ('error', 'null_dates', null_dates, 0),
    ('error', 'missing:staffed_adult_icu_bed_occupancy', no_occupancy, 0.25),
    ('error', 'missing:state', no_state, 0.01),
    ('error', 'missing:date', no_date, 0.01),
    ('warning', 'missing:staffed_adult_icu_bed_occupancy', no_occupancy, 0.12),
    ('warning', 'missing:adult_icu_bed_utilization', no_utilization, 0.12),
    ('warning', 'missing:previous_day_admission_influenza_confirmed', no_influenza, 0.20),
    ('warning', 'duplicates', surplus, 0),
    ('warning', 'utilization', too_high, 0),
    ('warning', 'over_capacity', too_full, 0)
) checks (severity, check_name, observed, threshold)
