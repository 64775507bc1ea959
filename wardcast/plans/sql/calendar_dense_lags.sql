select state, date, reported, occupancy,
    lag(occupancy, 1) over days as lag_1,
    lag(occupancy, 7) over days as lag_7,
    lag(occupancy, 14) over days as lag_14,
    avg(occupancy) over (days rows 6 preceding) as mean_7,
    avg(occupancy) over (days rows 13 preceding) as mean_14,
    avg(occupancy) over (days rows 29 preceding) as mean_30,
    count(occupancy) over (days rows 29 preceding)::int as n_known_30
from dense_days
window days as (partition by state order by date)
