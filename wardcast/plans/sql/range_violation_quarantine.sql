select row_id, rule, state, date, observed::double as observed, bound::double as bound
from daily_rows, lateral (values
    ('null_state', state is null, null, null),
    ('null_date', date is null, null, null),
    ('utilization_low', adult_icu_bed_utilization < 0, adult_icu_bed_utilization, 0),
    ('utilization_high', adult_icu_bed_utilization > 1.5, adult_icu_bed_utilization, 1.5),
    ('over_capacity', staffed_adult_icu_bed_occupancy > 1.1 * total_staffed_adult_icu_beds,
        staffed_adult_icu_bed_occupancy, 1.1 * total_staffed_adult_icu_beds)
) rules (rule, broken, observed, bound)
where broken
