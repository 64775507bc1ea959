with kept as (
    select * exclude (row_id) from daily_rows
    where state is not null and date is not null
    qualify row_number() over (partition by state, date order by row_id desc) = 1
), delivered as (select * exclude (row_id, pull_id, received_at) from newest_feed_rows)
select delivered.*, if(kept.state is null, 'inserted', 'updated') as action
from delivered left join kept using (state, date)
union all
select *, 'kept' from kept anti join delivered using (state, date)
