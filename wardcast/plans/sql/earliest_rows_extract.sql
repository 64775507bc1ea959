select row_number() over (order by date, row_id)::int as row_no, row_id, state, date,
    staffed_adult_icu_bed_occupancy, inpatient_beds_used, adult_icu_bed_utilization
from daily_rows
where date >= date '2020-01-01'
qualify row_no <= 1000
