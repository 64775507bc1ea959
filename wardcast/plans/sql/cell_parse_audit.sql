with cells as (
    select pull_id, feature as column_name, cell, value is not null as good from feed_values
    union all
    select pull_id, 'date', date_text, date is not null from feed_rows
), marked as (
    select *, coalesce(trim(cell, ' '), '') = '' as blank, not blank and not good as bad,
        count(*) over (partition by pull_id, column_name, cell) as n_alike
    from cells
)
select pull_id, column_name, count(*) filter (blank) as n_blank,
    count(*) filter (good) as n_well_formed, count(*) filter (bad) as n_malformed,
    first(cell order by n_alike desc, cell) filter (bad) as top_malformed,
    if(column_name = 'date', n_malformed > 0, n_well_formed = 0) as unusable
from marked
group by pull_id, column_name
