with negative as (select distinct row_id, true as is_negative from feed_values where value < 0)
select make_timestamp(epoch_us(received_at))::date as window_date,
    if(trim(state, ' ') <> '', state, '') as state, count(*) as n_rows,
    avg((staffed_adult_icu_bed_occupancy is null)::int) as null_rate,
    count(is_negative) as n_negative, count(*) - count(date) as n_bad_dates,
    max(date) as latest_date, max(received_at) as last_received_at,
    null_rate <= 0.5 as completeness_ok
from feed_rows left join negative using (row_id)
group by 1, 2
