with marked as (
    select *, count(occupancy) over days as run_no,
        lag(occupancy) over days as day_before, lead(occupancy) over days as day_after
    from dense_days
    window days as (partition by state order by date)
)
select state, min(date) as start_date, max(date) as end_date, count(*)::int as n_days,
    count(*) filter (not reported)::int as n_absent,
    max(day_before) as value_before, max(day_after) as value_after
from marked
where occupancy is null
group by state, run_no
