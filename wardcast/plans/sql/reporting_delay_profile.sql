with days as (
    select state, make_timestamp(epoch_us(min(received_at)))::date - date as delay,
        last(staffed_adult_icu_bed_occupancy order by received_at, row_id)
            - first(staffed_adult_icu_bed_occupancy order by received_at, row_id) as revision
    from feed_rows
    where has_key and date >= date '2024-07-01' and staffed_adult_icu_bed_occupancy is not null
    group by state, date
)
select state, count(*) as n_days, avg(delay) as mean_delay, max(delay)::int as max_delay,
    count(*) filter (delay > 2) as n_late, count(*) filter (revision <> 0) as n_revised,
    avg(abs(revision)) as mean_abs_revision
from days
group by state
