with fields as (
    select record_id, unnest(json_transform(doc, '{
        "state": "varchar", "date": "varchar", "total_staffed_adult_icu_beds": "varchar",
        "staffed_adult_icu_bed_occupancy": "varchar", "adult_icu_bed_utilization": "varchar",
        "inpatient_beds": "varchar", "inpatient_beds_used": "varchar",
        "inpatient_bed_utilization": "varchar",
        "previous_day_admission_adult_covid_confirmed": "varchar",
        "previous_day_admission_adult_covid_suspected": "varchar",
        "previous_day_admission_influenza_confirmed": "varchar",
        "total_staffed_pediatric_icu_beds": "varchar",
        "staffed_pediatric_icu_bed_occupancy": "varchar",
        "critical_staffing_shortage_today_yes": "varchar",
        "critical_staffing_shortage_today_no": "varchar",
        "anticipated_within_week_yes": "varchar", "anticipated_within_week_no": "varchar"}'))
    from json_records
)
select record_id, if(trim(state, ' ') = '', null, state) as state,
    try_cast(left(date, 10) as date) as date,
    nullif(nullif(try_cast(regexp_extract(columns(* exclude (record_id, state, date)),
        '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') as double),
        'inf'::double), '-inf'::double)
from fields
where regexp_full_match(fields.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00\.000)?')
    and try_cast(left(fields.date, 10) as date) >= date '2020-01-01'
