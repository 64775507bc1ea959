select unnest([
    'inpatient_beds', 'inpatient_beds_used', 'inpatient_beds_used_covid',
    'inpatient_beds_utilization', 'total_staffed_adult_icu_beds', 'adult_icu_bed_utilization',
    'previous_day_admission_adult_covid_confirmed', 'previous_day_admission_adult_covid_suspected',
    'previous_day_admission_influenza_confirmed', 'total_patients_hospitalized_confirmed_influenza',
    'critical_staffing_shortage_today_yes', 'critical_staffing_shortage_today_no',
    'critical_staffing_shortage_anticipated_within_week_yes',
    'critical_staffing_shortage_anticipated_within_week_no', 'staffed_adult_icu_bed_occupancy'
]) as feature
