with placed as (
    select *, dense_rank() over (partition by state order by date) as i,
        count(distinct date) over (partition by state) as n
    from history_rows
)
select row_id, state, date,
    case when 100 * i <= 70 * n then 'train' when 100 * i <= 85 * n then 'validation'
        else 'test' end as split
from placed
