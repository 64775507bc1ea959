-- The value, in every row of history, of each computable name in the caller's wanted(name).
with parts as (
    select name, regexp_replace(name, '_(lag|rolling_mean)_[0-9]+$', '') as feature,
        coalesce(try_cast(regexp_extract(name, '_lag_([0-9]+)$', 1) as int), 0) as back,
        coalesce(try_cast(regexp_extract(name, '_rolling_mean_([0-9]+)$', 1) as int), 1) as width
    from wanted
)
select row_id, state, date, place, n_places, name,
    coalesce(avg(filled) over (partition by state, name order by place
        rows between back + width - 1 preceding and back preceding), 0) as value
from filled_values join parts using (feature)
where width > 0
union all
select row_id, state, date, place, n_places, name,
    if(name = 'month', month(date), isodow(date) - 1)
from history_rows join wanted on name in ('day_of_week', 'month')
