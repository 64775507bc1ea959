select state, date, pull_id, staffed_adult_icu_bed_occupancy, inpatient_beds_used,
    adult_icu_bed_utilization
from feed_rows
where has_key and pull_id in (select pull_id from pull_checks where passed)
qualify row_number() over (partition by state, date order by received_at desc, row_id desc) = 1
