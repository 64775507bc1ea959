select row_id, state, date, feature, value is null as was_missing,
    coalesce(value, median(value) over (partition by state, feature), 0) as filled,
    row_number() over (partition by state, feature order by date, row_id) as place,
    count(*) over (partition by state, feature) as n_places
from daily_values
where state is not null and date is not null
