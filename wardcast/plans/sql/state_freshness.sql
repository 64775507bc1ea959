with days as (
    select state, date, staffed_adult_icu_bed_occupancy as occupancy from history_rows
    union all
    select state, date, staffed_adult_icu_bed_occupancy from feed_rows where has_key
), last_pull as (select make_timestamp(epoch_us(max(pulled_at)))::date as today from pulls)
select state, max(date) as latest_date,
    max(date) filter (occupancy is not null) as latest_value_date,
    (today - latest_date)::int as days_behind,
    (today - latest_value_date)::int as value_days_behind,
    days_behind <= 3 as fresh
from days join last_pull on date <= today
group by state, today
