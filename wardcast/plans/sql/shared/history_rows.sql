select *, row_number() over (partition by state order by date, row_id) as place,
    count(*) over (partition by state) as n_places
from daily_rows
where state is not null and date is not null
