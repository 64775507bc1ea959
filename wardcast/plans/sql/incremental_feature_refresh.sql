with delivered as (
    select state, date, staffed_adult_icu_bed_occupancy as occupancy from newest_feed_rows
), days as (
    select * from delivered
    union all
    select * from reported_occupancy anti join delivered using (state, date)
), touched as (
    select distinct state, date, true as is_touched from feed_rows
    where has_key
        and pull_id = (select pull_id from pulls order by pulled_at desc, pull_id desc limit 1)
)
select state, date, occupancy,
    lag(occupancy, 1) over w as lag_1, lag(occupancy, 7) over w as lag_7,
    lag(occupancy, 14) over w as lag_14,
    avg(occupancy) over (w rows 6 preceding) as mean_7,
    avg(occupancy) over (w rows 13 preceding) as mean_14,
    avg(occupancy) over (w rows 29 preceding) as mean_30,
    lead(occupancy, 1) over w as y_target_1, lead(occupancy, 2) over w as y_target_2,
    lead(occupancy, 3) over w as y_target_3, lead(occupancy, 4) over w as y_target_4,
    lead(occupancy, 5) over w as y_target_5, lead(occupancy, 6) over w as y_target_6,
    lead(occupancy, 7) over w as y_target_7
from days left join touched using (state, date)
window w as (partition by state order by date)
qualify bool_or(is_touched) over (w rows between 29 preceding and 7 following)
