with dates as (
    select date, row_number() over (order by date desc) as age, count(*) over () as n
    from (select distinct date from capacity_daily where date is not null)
)
select row_id, state, date, if(age > 44, 'train', 'validation') as split
from daily_rows join dates using (date)
where n > 44 and age > 30 and columns(daily_rows.* exclude (state)) is not null
