select state, date, staffed_adult_icu_bed_occupancy as occupancy
from daily_rows
where state is not null and date is not null
qualify row_number() over (partition by state, date order by row_id desc) = 1
