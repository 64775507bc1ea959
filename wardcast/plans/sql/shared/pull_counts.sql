with marked as (
    select *, count(*) over (partition by pull_id, state, date_text) > 1 as repeated from feed_rows
)
select pull_id, header, count(row_id) as n_rows,
    count(*) filter (bad_date) as n_bad_dates,
    count(*) filter (repeated) as duplicate_rows,
    count(*) filter (adult_icu_bed_utilization not between 0 and 1.5) as n_out_of_range,
    if(n_bad_dates = 0, make_timestamp(epoch_us(pulled_at))::date - max(date), null)::int
        as days_behind
from pulls left join marked using (pull_id)
group by pull_id, pulled_at, header
