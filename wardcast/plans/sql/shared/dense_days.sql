with calendar as (
    select state, unnest(generate_series(min(date), max(date), interval 1 day))::date as date
    from reported_occupancy group by state
)
select state, date, reported_occupancy.state is not null as reported, occupancy
from calendar left join reported_occupancy using (state, date)
